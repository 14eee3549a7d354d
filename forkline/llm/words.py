"""Whitespace tokenization. A word is a sequence of characters delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from forkline.llm.batches import counts_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about an and are as at be been but by can for from had has have he her his i if in is it its not of on or our
    she so that the their there they this to was we were what when which who will with would you your
    aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nach nicht
    oder sich sie sind und von war wie wir wird zu zum
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se son sont
    sur un une vous
    al como con del el este las lo los más no o para pero por su sus una y
    """.split())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text_col: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    mixed = (first * _HASH_MULTIPLIER + second) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign each distinct pair of ids a unique code, starting from 0 in order of first occurrence."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of each id's first occurrence. The ids must be numbered in order of first occurrence."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens (words or lines) for a batch of texts, in their original order.

    Token `i` is `vocabulary[ids[i]]` and belongs to text `owners[i]`. `counts` holds the token count per text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        return cls._of(tokens, pc.binary_length(tokens.flatten()))

    @classmethod
    def lines(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on line feeds, dropping blank lines and leaving the rest untrimmed."""
        tokens = pc.split_pattern(texts, "\n")
        return cls._of(
            tokens, pc.binary_length(pc.ascii_trim_whitespace(tokens.flatten()))
        )

    @classmethod
    def _of(cls, tokens: pa.ListArray, content_lengths: pa.Array) -> TokenizedTexts:
        has_content = content_lengths.to_numpy() > 0
        encoded = tokens.flatten().filter(has_content).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).to_numpy()[has_content]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(tokens)),
        )

    def per_text(
        self, positions: np.ndarray | slice, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the tokens at `positions` per text, or sum their `values` if provided."""
        return np.bincount(self.owners[positions], values, minlength=len(self.counts))

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum token values per text, given one value per vocabulary entry."""
        return self.per_text(
            slice(None), np.asarray(vocab_values, dtype=np.float64)[self.ids]
        )

    def count_bytes(self, characters: str) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each vocabulary entry."""
        offsets = counts_to_offsets(pc.binary_length(self.vocabulary).to_numpy())
        raw_bytes = np.frombuffer(
            self.vocabulary.buffers()[2] or b"", np.uint8, offsets[-1]
        )
        is_target_byte = np.isin(np.arange(256), list(characters.encode("ascii")))
        return np.add.reduceat(is_target_byte[raw_bytes], offsets[:-1], dtype=np.int64)

    def entry_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry. Unlike ids, hashes are stable across batches."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and id of each n-gram. N-grams share an id if and only if they are equal.

        N-grams of length 2, 4, 8... are factorized as pairs of shorter ones, which avoids hash collisions.
        """
        ids, length = self.ids, 1
        while length < n:
            step = min(length, n - length)
            ids = _factorize_pairs(ids[:-step], ids[step:])
            length = length + step
        starts = np.flatnonzero(self.owners[: len(ids)] == self.owners[n - 1 :])
        return starts, ids[starts]

    def own_windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `windows`, but ids are never shared across texts and are numbered in order of first occurrence."""
        starts, ids = self.windows(n)
        return starts, _factorize_pairs(self.owners[starts], ids)

    def repeats(self, n: int) -> np.ndarray:
        """Count the n-grams in each text that duplicate an earlier n-gram in the same text."""
        starts, ids = self.own_windows(n)
        return self.per_text(starts[~first_occurrence_mask(ids)])
