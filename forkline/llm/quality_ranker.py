"""The second quality filter: a Bradley-Terry ranker trained on preference pairs, with a quantile cutoff.

A document's strength is a weighted sum of its text features. The probability that one document is
preferred over another is the sigmoid of their strength difference, so the weights are fitted by
logistic regression on feature differences.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.llm.batches import make_text_udf, with_struct_fields
from forkline.llm.labels import sample_labels, with_texts
from forkline.llm.logistic import Calibration, fit_logistic, sigmoid
from forkline.llm.words import STOP_WORDS, TokenizedTexts
from forkline.plans.stored import materialize

# Strengths are clipped and rounded to two decimals, which keeps their histogram small and their quantiles exact.
_DECIMALS, _MAX_STRENGTH = 2, 100.0
_LABEL_SMOOTHING = 0.05

# Smoothing term added to the word or line count in each ratio, so very short texts contribute little evidence.
_PRIOR = 10
_PUNCTUATION = ".,;:'\"()-"


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of bounded features per text. The features are structural and largely language-independent."""
    words = TokenizedTexts.words(texts)
    lines = TokenizedTexts.lines(texts)
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(vocabulary).to_numpy()
    punctuation = words.count_bytes(string.punctuation)
    sentence_marks = words.count_bytes(_PUNCTUATION)
    emphasis_marks = words.count_bytes("!?")
    word_masks = (
        pc.is_in(vocabulary, pa.array(sorted(STOP_WORDS), vocabulary.type)),
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_title(vocabulary),
        words.count_bytes(string.digits) > 0,
        sentence_marks > 0,
        emphasis_marks > 0,
        punctuation > sentence_marks + emphasis_marks,
        punctuation == lengths,
        lengths <= 2,
        lengths >= 20,
    )
    adjacent_repeats = np.flatnonzero(
        (words.ids[1:] == words.ids[:-1]) & (words.owners[1:] == words.owners[:-1])
    )
    counts = [
        *map(words.total, word_masks),
        words.per_text(adjacent_repeats),
        words.repeats(1),
        words.repeats(4),
    ]
    ratios = [count / (words.counts + _PRIOR) for count in counts]
    return np.column_stack([*ratios, lines.repeats(1) / (lines.counts + _PRIOR)])


@dataclass(frozen=True)
class Ranker:
    """Bradley-Terry model. `calibration` maps strength to the odds of winning, or is None without training pairs."""

    weights: np.ndarray
    calibration: Calibration | None = None

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return np.clip(features @ self.weights, -_MAX_STRENGTH, _MAX_STRENGTH).round(
            _DECIMALS
        )

    def doubts(self, strengths: np.ndarray) -> np.ndarray:
        """Return the probability of losing. Small values are zeroed so they do not accumulate over a clean corpus."""
        probabilities = (
            sigmoid(-self.calibration.log_odds(strengths))
            if self.calibration
            else np.zeros(len(strengths))
        )
        return np.where(probabilities < _LABEL_SMOOTHING, 0, probabilities)


def preferences_from_labels(
    labels: DataFrame, max_rows: int = 10_000, pairs_per_document: int = 4
) -> DataFrame:
    """Build pairs of a positive `winner_id` and a negative `loser_id` from at most `max_rows` labelled documents.

    Each majority-class document appears in `pairs_per_document` pairs, so the pair count grows only linearly.
    """
    sample = sample_labels(labels, max_rows).toArrow()
    positive_ids, negative_ids = (
        sample["doc_id"].to_numpy()[sample["quality"].to_numpy() == label]
        for label in (1, 0)
    )
    size = (
        max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    shuffle = np.random.default_rng(0).permutation
    winners, losers = (
        np.concatenate(
            [np.resize(shuffle(ids), size) for _ in range(pairs_per_document)]
        )
        for ids in (positive_ids, negative_ids)
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner_id": winners, "loser_id": losers})
    )


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    penalty: float = 1e-5,
) -> Ranker:
    """Train on at most `max_pairs` rows of `winner_id` and `loser_id`, sampled by hash.

    Executors extract features from the full texts, so no text is collected. Pairs with a null id, an
    unknown document or the same document on both sides are dropped; duplicate pairs carry more weight.
    """
    pairs = preferences.select("winner_id", "loser_id").filter("winner_id != loser_id")
    pairs = (
        pairs.orderBy(F.xxhash64("winner_id", "loser_id")).limit(max_pairs).toArrow()
    )
    ids = pc.unique(
        pa.chunked_array(
            pairs["winner_id"].chunks + pairs["loser_id"].chunks,
            pairs["winner_id"].type,
        )
    )
    features_udf = make_text_udf(
        lambda texts: [list(extract_text_features(texts))], "features array<double>"
    )
    examples = with_texts(
        documents.sparkSession.createDataFrame(pa.table({"doc_id": ids})), documents
    )
    examples = (
        examples.select("doc_id", features_udf("text")["features"].alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )

    num_features = extract_text_features(pa.array([""])).shape[1]
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, num_features)
    )
    pair_indices = pa.table(
        {
            name: pc.index_in(pairs[name], examples["doc_id"])
            for name in pairs.column_names
        }
    ).drop_null()
    winners, losers = (column.to_numpy() for column in pair_indices.columns)
    ranker = Ranker(
        fit_logistic(
            features[winners] - features[losers], np.ones(len(pair_indices)), penalty
        )
    )
    if not len(pair_indices):
        return ranker
    wins, losses = (
        np.bincount(indices, minlength=len(features)) for indices in (winners, losers)
    )
    has_comparisons = wins + losses > 0
    win_rates = wins[has_comparisons] / (wins + losses)[has_comparisons]
    return Ranker(
        ranker.weights,
        Calibration.fit(ranker.strengths(features[has_comparisons]), win_rates),
    )


def rank_documents(
    documents: DataFrame, ranker: Ranker, text: str = "text"
) -> DataFrame:
    """Add a `strength` column without a shuffle. It depends only on the row's full text; null is treated as empty."""
    strength_udf = make_text_udf(
        lambda texts: [ranker.strengths(extract_text_features(texts))],
        "strength double",
    )
    return with_struct_fields(documents, strength_udf(text))


def apply_quantile_cutoff(
    ranked: DataFrame,
    ranker: Ranker,
    reject_fraction: float | None = None,
    pass_mark: float = 0.7,
) -> DataFrame:
    """Add a `score` from 0 to 1 and a `kept` flag that is false for the lowest-ranked `reject_fraction` of rows.

    The cutoff is an exact quantile of all strengths, and tied rows are kept or rejected together. By
    default the fraction is the ranker's expected proportion of losers among these rows, so almost nothing
    is rejected from a clean corpus; tied rows are rejected if most of them fall within that fraction.
    An explicit fraction is an upper bound, so tied rows are kept. The score is the Bradley-Terry probability
    of beating a fixed reference, chosen so that the lowest-ranked kept document scores `pass_mark`.

    The input is materialized so it is ranked only once: select the columns you need first.
    """
    ranked = materialize(ranked)
    histogram = (
        ranked.groupBy("strength")
        .agg(F.count("*").alias("rows"))
        .toArrow()
        .sort_by("strength")
    )
    strengths = histogram["strength"].to_numpy()
    counts = histogram["rows"].to_numpy()
    if reject_fraction is None:
        cutoff_index = np.searchsorted(
            np.cumsum(counts) - counts / 2, counts @ ranker.doubts(strengths)
        )
    else:
        cutoff_index = np.searchsorted(
            np.cumsum(counts), round(reject_fraction * counts.sum()), side="right"
        )
    candidate_cutoffs = np.append(
        strengths, strengths.max(initial=-_MAX_STRENGTH) + 10.0**-_DECIMALS
    )
    cutoff = float(candidate_cutoffs[cutoff_index])
    score = pass_mark / (
        pass_mark + (1 - pass_mark) * F.exp(cutoff - F.col("strength"))
    )
    return ranked.withColumns({"score": score, "kept": F.col("strength") >= cutoff})
