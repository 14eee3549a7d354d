"""Shingle sets, MinHash signatures, and candidate pair filtering by Bayesian pruning and exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forkline.llm.batches import iter_bounded_slices, counts_to_offsets
from forkline.llm.words import TokenizedTexts, combine_hashes, first_occurrence_mask

_SHINGLES_PER_STEP = 1 << 16
_PROBES_PER_STEP = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate settings: texts match if their `width`-word shingles have Jaccard similarity >= `percent` / 100.

    `miss_probability` is the approximate false negative rate for a pair exactly at the threshold;
    the rate drops sharply above it. This budget is split evenly between LSH banding and Bayesian pruning.
    There are no false positives.
    """

    percent: int = 80
    width: int = 5
    miss_probability: float = 1e-4
    hashes: int = 256
    batch: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent < 100
            or self.hashes % self.batch
            or self._bands_needed(1) > self.hashes
        ):
            raise ValueError(
                "The threshold must lie between 0 and 100, with enough hashes, in whole batches."
            )

    def _bands_needed(self, band_width: int) -> float:
        return math.log(self.miss_probability / 2) / math.log1p(
            -((self.percent / 100) ** band_width)
        )

    @cached_property
    def band_width(self) -> int:
        """The largest (most selective) band width for which the required bands fit in the signature."""
        return (
            next(
                width
                for width in count(2)
                if self._bands_needed(width) > self.hashes // width
            )
            - 1
        )

    @cached_property
    def bands(self) -> int:
        return math.ceil(self._bands_needed(self.band_width))

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum matching hashes a pair needs after each batch to avoid pruning (BayesLSH, Satuluri et al. 2012).

        With a uniform prior, the posterior of the similarity after m matches in n hashes is Beta(m + 1, n - m + 1).
        Its mass above a threshold t equals the Binomial(n + 1, t) CDF at m.
        """
        hash_counts = range(self.batch, self.hashes + 1, self.batch)
        t = self.percent / 100
        miss_budget = self.miss_probability / 2 / len(hash_counts)

        def find_min_matches(n: int) -> int:
            cdf = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
                for m in range(n + 1)
            )
            return next((m for m, mass in enumerate(cdf) if mass >= miss_budget), n)

        return list(map(find_min_matches, hash_counts))

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs that pass Bayesian pruning. Pruned pairs skip the remaining batches."""
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch_index, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            hashes = signatures[
                :, batch_index * self.batch : (batch_index + 1) * self.batch
            ]
            matches += (hashes[left[candidates]] == hashes[right[candidates]]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one row per signature."""
        return np.frombuffer(
            b"".join(signatures.to_numpy(zero_copy_only=False)), np.uint8
        ).reshape(-1, self.hashes)


class ShingleSets:
    """The distinct shingles of each text after ASCII lowercasing. Short non-empty texts are padded to one shingle."""

    def __init__(self, texts: pa.Array, similarity: Similarity) -> None:
        self._similarity = similarity
        self._words = _pad_short_texts(
            TokenizedTexts.words(pc.ascii_lower(texts)), similarity.width
        )
        starts, shingles = self._words.windows(similarity.width)
        members = pa.array(
            self._words.owners[starts] << 32 | shingles
        ).dictionary_encode()
        self._members = members.dictionary.to_numpy()
        self._starts = starts[first_occurrence_mask(members.indices.to_numpy())]
        self.sizes = self._words.per_text(self._starts)
        self._offsets = counts_to_offsets(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every shingle in every set, ordered by text."""
        word_hashes = np.append(self._words.entry_hashes(), np.uint64(0))[
            self._words.ids
        ]
        hashes = word_hashes[self._starts]
        for offset in range(1, self._similarity.width):
            hashes = combine_hashes(hashes, word_hashes[self._starts + offset])
        return hashes

    def signatures(self) -> np.ndarray:
        """Return one row of 8-bit MinHash values per text (Li and König 2010). Collisions only add candidates."""
        similarity = self._similarity
        hashes = (self.hashes() >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        multipliers = (
            np.random.default_rng(similarity.seed).integers(
                0, 1 << 32, similarity.hashes, np.uint32
            )
            | 1
        )
        min_hashes = np.zeros((similarity.hashes, len(self.sizes)), np.uint64)
        non_empty = np.flatnonzero(self.sizes)
        for chunk in iter_bounded_slices(self.sizes[non_empty], _SHINGLES_PER_STEP):
            text_indices = non_empty[chunk]
            chunk_hashes = hashes[
                self._offsets[text_indices[0]] : self._offsets[text_indices[-1] + 1]
            ]
            starts, out = self._offsets[text_indices] - self._offsets[
                text_indices[0]
            ], np.empty_like(chunk_hashes)
            min_hashes[:, text_indices] = [
                np.minimum.reduceat(np.multiply(chunk_hashes, multiplier, out), starts)
                for multiplier in multipliers
            ]
        return np.ascontiguousarray(
            combine_hashes(min_hashes, min_hashes).T >> np.uint64(56), dtype=np.uint8
        )

    @cached_property
    def _sorted_members(self) -> np.ndarray:
        return np.sort(self._members)

    def linked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of non-empty texts meets the threshold, by exact Jaccard similarity (no hashing)."""
        members = self._sorted_members
        intersection = np.zeros(len(left), np.int64)
        for chunk in iter_bounded_slices(self.sizes[left], _PROBES_PER_STEP):
            sizes = self.sizes[left[chunk]]
            starts = counts_to_offsets(sizes)
            left_members = members[
                np.arange(starts[-1])
                + np.repeat(self._offsets[left[chunk]] - starts[:-1], sizes)
            ]
            probe_keys = left_members + np.repeat(
                (right[chunk] - left[chunk]) << 32, sizes
            )
            is_match = (
                members.take(np.searchsorted(members, probe_keys), mode="clip")
                == probe_keys
            )
            intersection[chunk] = np.add.reduceat(is_match, starts[:-1], dtype=np.int64)
        return 100 * intersection >= self._similarity.percent * (
            self.sizes[left] + self.sizes[right] - intersection
        )


def _pad_short_texts(words: TokenizedTexts, width: int) -> TokenizedTexts:
    """Pad non-empty texts of fewer than `width` words with an out-of-vocabulary token."""
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    text_indices = np.repeat(np.arange(len(pad_counts)), pad_counts)
    ends = np.cumsum(words.counts)[text_indices]
    ids = np.insert(words.ids, ends, len(words.vocabulary))
    return TokenizedTexts(
        words.vocabulary,
        ids,
        np.insert(words.owners, ends, text_indices),
        words.counts + pad_counts,
    )
