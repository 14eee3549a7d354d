"""Batch recommender that evaluates searches without joining each one to every listing in its city."""
