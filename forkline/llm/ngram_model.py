"""Text quality classifier: calibrated logistic regression on hashed word and character n-grams."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forkline.llm.batches import counts_to_offsets, make_text_udf, with_struct_fields
from forkline.llm.labels import sample_labels, with_texts
from forkline.llm.logistic import Calibration, SparseRows, fit_logistic, sigmoid
from forkline.llm.words import TokenizedTexts, combine_hashes

BUCKET_BITS = 15
CHAR_WIDTHS = (2, 3)

_BIAS_INDEX = 1 << BUCKET_BITS
_NUM_FEATURES = _BIAS_INDEX + 1
# Smoothing term added to the word count when normalizing counts, so short texts contribute little evidence.
_PRIOR_WORDS = 10
_FOLDS = 3


class _HashedNgrams:
    """Hash buckets for the n-grams in a batch of texts.

    Each distinct word is hashed once, along with the n-grams of its space-padded UTF-8 bytes:
    bucket `inner[i]` belongs to vocabulary entry `entries[i]`. `pairs` holds the bucket of each
    word bigram, and `pair_starts` holds its start position.
    """

    def __init__(self, words: TokenizedTexts) -> None:
        hashes = words.entry_hashes()
        padded = pc.binary_join_element_wise(
            " ", words.vocabulary.cast(pa.string()), " ", ""
        )
        byte_to_entry = np.repeat(
            np.arange(len(padded)), pc.binary_length(padded).to_numpy()
        )
        utf8_bytes = np.frombuffer(
            padded.buffers()[2] or b"", np.uint8, len(byte_to_entry)
        ).astype(np.uint64)
        entries = [np.arange(len(hashes))]
        buckets = [_hash_to_bucket(hashes)]
        rolling_hashes = utf8_bytes
        for width in range(2, max(CHAR_WIDTHS) + 1):
            rolling_hashes = combine_hashes(
                rolling_hashes[:-1], utf8_bytes[width - 1 :]
            )
            if width in CHAR_WIDTHS:
                valid_starts = np.flatnonzero(
                    byte_to_entry[: len(rolling_hashes)] == byte_to_entry[width - 1 :]
                )
                entries.append(byte_to_entry[valid_starts])
                buckets.append(_hash_to_bucket(rolling_hashes[valid_starts]))
        self.entries = np.concatenate(entries)
        self.inner = np.concatenate(buckets)

        self.pair_starts = np.flatnonzero(words.owners[:-1] == words.owners[1:])
        first = hashes[words.ids[self.pair_starts]]
        second = hashes[words.ids[self.pair_starts + 1]]
        # All bigrams of two identical words share a bucket, so repetition is detected even for unseen words.
        self.pairs = _hash_to_bucket(combine_hashes(first, second) * (first != second))


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass(frozen=True)
class NgramModel:
    weights: np.ndarray
    calibration: Calibration = Calibration()

    def margins(self, words: TokenizedTexts) -> np.ndarray:
        """Return each text's dot product of features and weights, summed per word to avoid building feature vectors."""
        ngrams = _HashedNgrams(words)
        entry_weights = np.bincount(
            ngrams.entries, self.weights[ngrams.inner], minlength=len(words.vocabulary)
        )
        total = words.total(entry_weights) + words.per_text(
            ngrams.pair_starts, self.weights[ngrams.pairs]
        )
        return total / (words.counts + _PRIOR_WORDS) + self.weights[_BIAS_INDEX]

    def probabilities(self, words: TokenizedTexts) -> np.ndarray:
        return sigmoid(self.calibration.log_odds(self.margins(words)))


def ngram_frequencies(texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's sparse features as buckets and frequencies. The last feature is a constant 1 for the bias."""
    words = TokenizedTexts.words(texts)
    ngrams = _HashedNgrams(words)
    smoothed_lengths = words.counts + _PRIOR_WORDS
    entry_offsets = counts_to_offsets(
        np.bincount(ngrams.entries, minlength=len(words.vocabulary))
    )
    # Count words before expanding them into n-grams, so memory scales with the distinct words per text.
    text_word_keys, word_counts = np.unique(
        words.owners << 32 | words.ids, return_counts=True
    )
    word_buckets = pa.LargeListArray.from_arrays(
        entry_offsets, ngrams.inner[np.argsort(ngrams.entries)]
    ).take(text_word_keys & 0xFFFFFFFF)
    parent_indices = pc.list_parent_indices(word_buckets).to_numpy()
    word_features = (text_word_keys >> 32)[
        parent_indices
    ] * _NUM_FEATURES + word_buckets.flatten().to_numpy(), word_counts[parent_indices]
    bigram_features = np.unique(
        words.owners[ngrams.pair_starts] * _NUM_FEATURES + ngrams.pairs,
        return_counts=True,
    )
    bias_features = np.arange(len(texts)) * _NUM_FEATURES + _BIAS_INDEX, np.ones(
        len(texts)
    )
    flat_indices, counts = map(
        np.concatenate, zip(word_features, bigram_features, bias_features)
    )
    flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
    (text_indices, buckets), counts = np.divmod(
        flat_indices, _NUM_FEATURES
    ), np.bincount(inverse, counts)
    frequencies = np.where(
        buckets == _BIAS_INDEX, 1, counts / smoothed_lengths[text_indices]
    ).astype(np.float32)
    offsets = counts_to_offsets(np.bincount(text_indices)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, buckets.astype(np.int32)
    ), pa.ListArray.from_arrays(offsets, frequencies)


def fit_ngram_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = 3000, penalty: float = 1e-5
) -> NgramModel:
    """Train on at most `max_rows` labelled documents. Executors hash the full texts; only features are collected.

    The weights are averaged over three cross-validation folds, and the out-of-fold margins calibrate
    the probabilities. If either label occurs fewer than three times, training is skipped and the
    model predicts the smoothed fraction of positive labels for every text.
    """
    features_udf = make_text_udf(
        ngram_frequencies, "buckets array<int>, frequencies array<float>"
    )
    examples = with_struct_fields(
        with_texts(sample_labels(labels, max_rows), documents), features_udf("text")
    ).drop("text")
    examples = examples.toArrow().sort_by(
        [("quality", "ascending"), ("doc_id", "ascending")]
    )
    targets = examples["quality"].to_numpy()
    num_negative, num_positive = np.bincount(targets, minlength=2)
    if min(num_negative, num_positive) < _FOLDS:
        return NgramModel(
            np.zeros(_NUM_FEATURES),
            Calibration(0.0, math.log((num_positive + 1) / (num_negative + 1))),
        )

    def build_feature_matrix(row_mask: np.ndarray) -> SparseRows:
        return SparseRows(
            examples["buckets"].filter(row_mask),
            examples["frequencies"].filter(row_mask),
            _NUM_FEATURES,
        )

    fold_weights, margins = [], np.empty(len(targets))
    for fold in range(_FOLDS):
        held_out = np.arange(len(targets)) % _FOLDS == fold
        fold_weights.append(
            fit_logistic(build_feature_matrix(~held_out), targets[~held_out], penalty)
        )
        margins[held_out] = build_feature_matrix(held_out) @ fold_weights[-1]
    # Smooth the calibration targets away from 0 and 1 based on the class counts, as in Platt scaling.
    smoothed_targets = np.where(
        targets, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return NgramModel(
        np.mean(fold_weights, axis=0), Calibration.fit(margins, smoothed_targets)
    )
