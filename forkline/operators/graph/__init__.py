"""Operators on the bipartite graph of cities and the cuisines served there."""
