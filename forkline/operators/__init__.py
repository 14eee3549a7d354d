"""Analytics operators, implemented as DataFrame transformations."""
