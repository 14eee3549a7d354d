"""Query plan patterns shared by the operators, all designed to handle skewed keys."""
