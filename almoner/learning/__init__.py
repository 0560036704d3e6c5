"""Machine learning alternatives to rule-based scoring: predictions, segments and recommendations."""
