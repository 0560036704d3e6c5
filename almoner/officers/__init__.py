"""Gift officer reporting: portfolios and visit outcomes."""
