"""Data quality checks for source issues that the scores and reports would silently ignore."""
