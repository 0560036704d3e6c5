"""Gift analytics: donor loyalty, campaign progress, estimates and projections."""
