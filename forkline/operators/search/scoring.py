"""The scoring formula used to rank the restaurants that match a search."""

RATING_WEIGHT = 0.7
VOTES_WEIGHT = 0.3


def score(rating, votes_pct):
    """Return the weighted sum of rating and vote percentile. Accepts columns or arrays."""
    return RATING_WEIGHT * rating + VOTES_WEIGHT * votes_pct
