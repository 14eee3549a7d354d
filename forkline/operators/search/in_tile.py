"""Vectorized computations that a task runs on each pool in one tile of listings and searches.

A pool's listings are sorted by cost. Searches whose minimum ratings select the same listings form
a cohort, and each search matches the prefix of those listings within its budget. Counts and ranks
therefore take one pass per cohort, regardless of how many searches it contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forkline.functions.numbers import RANKING_DECIMALS
from forkline.operators.search.scoring import score
from forkline.operators.search.tiles import FILTER_KEYS

RESULT_COLUMNS = ["restaurant_id", "name", "rating", "cost", "votes"]

# Pairwise arrays of searches or candidates against listings are built this many rows at a time.
_CHUNK_SIZE = 64


def summarize(listings: pa.Table, searches: pa.Table) -> pa.Table:
    """Return each search's tile counts, lowest cost meeting its minimum rating and highest rating within budget."""
    match_counts, candidate_counts = np.zeros((2, len(searches)), np.int64)
    min_cost, max_rating = np.full((2, len(searches)), np.nan)
    for pool in _iter_pools(listings, searches):
        for eligible, cohort, prefix_lengths in pool.cohorts(len(searches)):
            match_counts[pool.asking[cohort]], min_cost[pool.asking[cohort]] = (
                prefix_lengths,
                pool.cost[eligible[0]],
            )
        running_max_rating = np.append(np.nan, np.maximum.accumulate(pool.rating))
        max_rating[pool.asking] = running_max_rating[
            np.searchsorted(pool.cost, pool.budget, "right")
        ]
        candidate_counts[pool.asking] = len(pool.members)
    return _append_columns(
        searches.select([*FILTER_KEYS, "band"]),
        matches=match_counts,
        candidates=candidate_counts,
        needed_budget=min_cost,
        reachable_rating=max_rating,
    )


def count_requests(listings: pa.Table, searches: pa.Table) -> pa.Table:
    """Sum the request counts of the searches that each listing matches in this tile."""
    request_counts = searches["requests"].to_numpy()
    times_matched = np.zeros(len(listings), np.int64)
    for pool in _iter_pools(listings, searches):
        for eligible, cohort, prefix_lengths in pool.cohorts(len(searches)):
            requests_by_prefix = np.bincount(
                prefix_lengths, request_counts[pool.asking[cohort]], len(eligible) + 1
            ).astype(np.int64)
            times_matched[pool.members[eligible]] += (
                requests_by_prefix.sum() - requests_by_prefix.cumsum()[:-1]
            )
    return _append_columns(
        listings.select(["restaurant_id", "city"]), times_matched=times_matched
    ).filter(times_matched > 0)


def select_top_listings(listings: pa.Table, searches: pa.Table, limit: int) -> pa.Table:
    """Return each search's top `limit` listings in this tile, with their vote percentile across the whole pool.

    When a pool is split into bands, each search carries its match counts overall (`total`), in lower bands
    (`lower`) and, if all of this band's listings tie, in this band (`tied`). Otherwise these are 0.
    """
    total, lower, tied = (
        searches[name].to_numpy()[:, None] for name in ("total", "lower", "tied")
    )
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for pool in _iter_pools(listings, searches):
        pool_candidates = pool.contenders(
            limit, most_matches=total[pool.asking].max(initial=len(pool.members))
        )
        for eligible, cohort, prefix_lengths in pool.cohorts(_CHUNK_SIZE):
            candidates = pool_candidates[
                pool.rating[pool_candidates] >= pool.min_rating[cohort[0]]
            ]
            search_indices = pool.asking[cohort]
            fewer_counts, equal_counts, match_counts = pool.vote_counts(
                eligible, prefix_lengths, candidates
            )
            rank = (
                lower[search_indices]
                + fewer_counts
                + (np.maximum(equal_counts, tied[search_indices]) + 1) / 2
            )
            votes_pct = rank / np.maximum(total[search_indices], match_counts).clip(
                min=1
            )
            within_budget = pool.cost[candidates] <= pool.budget[cohort, None]
            sort_keys = np.where(
                within_budget,
                -np.round(score(pool.rating[candidates], votes_pct), RANKING_DECIMALS),
                np.nan,
            )
            order = np.argsort(sort_keys, axis=1, kind="stable")[:, :limit]
            rows, cols = np.nonzero(np.take_along_axis(within_budget, order, axis=1))
            results.append(
                (
                    search_indices[rows],
                    pool.members[candidates[order[rows, cols]]],
                    votes_pct[rows, order[rows, cols]],
                )
            )
    search_indices, listing_indices, votes_pct = map(
        np.concatenate, zip(*results, strict=True)
    )
    search_rows = searches.select([*FILTER_KEYS, "requests"]).take(search_indices)
    listing_rows = listings.select(RESULT_COLUMNS).take(listing_indices)
    return _append_columns(
        pa.table(
            search_rows.columns + listing_rows.columns,
            search_rows.column_names + RESULT_COLUMNS,
        ),
        votes_pct=votes_pct,
    )


def _iter_pools(listings: pa.Table, searches: pa.Table) -> Iterator[_Pool]:
    """Yield the pools that have both listings and searches in this tile."""
    ids, rating, cost, votes = (
        listings[name].to_numpy()
        for name in ("restaurant_id", "rating", "cost", "votes")
    )
    budget = searches["top_cost"].to_numpy()
    min_rating = searches["least_rating"].to_numpy()
    search_patterns = searches["pattern"].combine_chunks().dictionary_encode()
    cost_order = np.argsort(cost)
    listing_patterns = listings["patterns"].combine_chunks().take(cost_order)

    def group_by_pool(indices: np.ndarray, pool_ids: pa.Array) -> list[np.ndarray]:
        group_keys = pool_ids.fill_null(-1).to_numpy()
        order = np.argsort(group_keys, kind="stable")
        return np.split(
            indices[order],
            np.searchsorted(
                group_keys[order], np.arange(len(search_patterns.dictionary))
            ),
        )[1:]

    listings_by_pool = group_by_pool(
        cost_order[pc.list_parent_indices(listing_patterns).to_numpy()],
        pc.index_in(listing_patterns.flatten(), search_patterns.dictionary),
    )
    for listing_indices, search_indices in zip(
        listings_by_pool,
        group_by_pool(np.arange(len(searches)), search_patterns.indices),
        strict=True,
    ):
        if len(listing_indices):
            listing_columns = (
                ids[listing_indices],
                rating[listing_indices],
                cost[listing_indices],
                votes[listing_indices],
            )
            yield _Pool(
                listing_indices,
                *listing_columns,
                search_indices,
                budget[search_indices],
                min_rating[search_indices],
            )


@dataclass(frozen=True)
class _Pool:
    """A pool's columns as arrays. Methods accept and return indices into these arrays.

    `members` and `asking` hold the tile row indices of the pool's listings and searches, respectively.
    """

    members: np.ndarray
    ids: np.ndarray
    rating: np.ndarray
    cost: np.ndarray
    votes: np.ndarray
    asking: np.ndarray
    budget: np.ndarray
    min_rating: np.ndarray

    def cohorts(
        self, chunk_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield cohort chunks as (listings eligible by rating, searches sorted by budget, match count per search)."""
        ratings = np.unique(self.rating)
        eligible = np.arange(len(self.members))
        rating_levels = np.searchsorted(ratings, self.min_rating)
        search_order = np.lexsort((self.budget, rating_levels))[
            : np.count_nonzero(rating_levels < len(ratings))
        ]
        for cohort in np.split(
            search_order,
            np.flatnonzero(np.diff(rating_levels[search_order], prepend=-1)),
        )[1:]:
            eligible = eligible[self.rating[eligible] >= self.min_rating[cohort[0]]]
            prefix_lengths = np.searchsorted(
                self.cost[eligible], self.budget[cohort], "right"
            )
            for start in range(0, len(cohort), chunk_size):
                yield eligible, cohort[start : start + chunk_size], prefix_lengths[
                    start : start + chunk_size
                ]

    def contenders(self, limit: int, most_matches: int) -> np.ndarray:
        """Return the candidate listings that could rank in the top `limit` of some search, sorted by id.

        A listing is pruned once `limit` others dominate it: they match whenever it does and always outrank it.
        """
        remaining = np.lexsort((self.ids, -self.votes, -self.rating))
        dominator_counts = np.zeros(len(remaining), int)
        retained_chunks = []
        while len(remaining) > _CHUNK_SIZE:
            chunk = remaining[:_CHUNK_SIZE]
            remaining = remaining[_CHUNK_SIZE:]
            retained_chunks.append(chunk)
            dominator_counts = dominator_counts[_CHUNK_SIZE:] + self._always_before(
                chunk[:, None], remaining, most_matches
            ).sum(axis=0)
            remaining = remaining[dominator_counts < limit]
            dominator_counts = dominator_counts[dominator_counts < limit]
        candidates = np.concatenate([*retained_chunks, remaining])
        return candidates[np.argsort(self.ids[candidates])]

    def _always_before(
        self, candidate: np.ndarray, other: np.ndarray, most_matches: int
    ) -> np.ndarray:
        """Check whether `candidate` outranks `other` wherever `other` matches. Assumes its rating is no lower."""
        # The score difference must be large enough to survive ranking rounding and floating-point error.
        tolerance = 2 * 10.0**-RANKING_DECIMALS + 8 * np.spacing(
            np.abs(self.rating[other])
        )
        score_threshold = score(self.rating[other], 0) + tolerance

        def outscores(min_pct_diff: float) -> np.ndarray:
            return score(self.rating[candidate], min_pct_diff) > score_threshold

        outranks_on_equal_votes = outscores(0) | (self.ids[candidate] < self.ids[other])
        return (self.cost[candidate] <= self.cost[other]) & (
            outscores(-1)
            | (self.votes[candidate] >= self.votes[other]) & outranks_on_equal_votes
            | (self.votes[candidate] > self.votes[other]) & outscores(1 / most_matches)
        )

    def vote_counts(
        self, eligible: np.ndarray, prefix_lengths: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Count each search's matches with fewer votes than each candidate, with equal votes, and in total."""
        unique_votes, vote_indices = np.unique(
            self.votes[candidates], return_inverse=True
        )
        # Bin 2i + 1 holds votes equal to unique_votes[i]; even bins hold the values in between.
        bin_edges = np.column_stack(
            [unique_votes, np.nextafter(unique_votes, np.inf)]
        ).ravel()
        bin_indices = np.searchsorted(
            bin_edges, self.votes[eligible[: prefix_lengths[-1]]], "right"
        )
        first_search = np.repeat(
            np.arange(len(prefix_lengths)), np.diff(prefix_lengths, prepend=0)
        )
        num_bins = len(bin_edges) + 1
        counts = np.bincount(
            first_search * num_bins + bin_indices,
            minlength=len(prefix_lengths) * num_bins,
        )
        counts = counts.reshape(len(prefix_lengths), num_bins).cumsum(axis=0)
        return (
            counts.cumsum(axis=1)[:, 2 * vote_indices],
            counts[:, 2 * vote_indices + 1],
            counts.sum(axis=1, keepdims=True),
        )


def _append_columns(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Append columns to the table, converting their NaN values to null."""
    for name, values in columns.items():
        table = table.append_column(name, pa.array(values, from_pandas=True))
    return table
