"""Tests for the quality rules and the Bradley-Terry ranker."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forkline.llm import quality_ranker as ranking
from forkline.llm.labels import sample_labels
from forkline.llm.logistic import SparseRows, fit_logistic, sigmoid
from forkline.llm.ngram_model import fit_ngram_model, ngram_frequencies
from forkline.llm.quality_rules import Thresholds, apply_quality_rules
from forkline.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    make_labelled_rows,
    prose,
    with_extra_columns,
    extract_words,
)
from tests.support import get_physical_plan, collect_rows

LABELLED_SCHEMA = "doc_id long, text string, quality int"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def training(spark):
    return make_df(spark, LABELLED_SCHEMA, make_labelled_rows(300, seed=1))


@pytest.fixture(scope="module")
def unseen(spark):
    return make_df(spark, LABELLED_SCHEMA, make_labelled_rows(200, seed=2))


@pytest.fixture(scope="module")
def model(training):
    return fit_ngram_model(training, training)


@pytest.fixture(scope="module")
def ranker(training):
    return ranking.fit_ranker(training, ranking.preferences_from_labels(training))


def counted_by_hand(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark, model):
    rng = random.Random(3)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "<b>\n"], [6, 3, 1], k=rng.randrange(90)))
        for _ in range(200)
    ]
    long_text = prose(rng, 250_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        repetitive_texts[0],
        f"{long_text} {long_text[:300]}",
        *EDGE_CASE_TEXTS,
    ]
    verdicts_df = apply_quality_rules(documents(spark, texts), model).orderBy("doc_id")
    assert collect_rows(verdicts_df, *COUNT_COLUMNS) == list(
        map(counted_by_hand, texts)
    )
    assert verdicts_df.filter(
        "(base_failed AND kept) OR NOT probability BETWEEN 0 AND 1"
    ).isEmpty()


def test_thresholds_are_inclusive(spark, model):
    words = [f"w{n}" for n in range(85)]
    texts = [
        " ".join(tokens)
        for tokens in (
            words[:20],
            words[:19],
            words + words[:15],
            words[:84] + words[:15],
        )
    ]
    verdicts_df = apply_quality_rules(
        documents(spark, texts), model, Thresholds(min_probability=0)
    )
    assert collect_rows(verdicts_df.orderBy("doc_id"), "kept") == [
        (True,),
        (False,),
        (True,),
        (False,),
    ]


def test_model_classifies_unseen_texts_without_shuffle(unseen, model):
    verdicts_df = apply_quality_rules(unseen, model)
    assert verdicts_df.filter("base_failed OR kept != (quality = 1)").isEmpty()
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_probabilities_are_calibrated_to_label_noise(spark, unseen):
    rng = random.Random(4)
    noisy_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [
            (n, text, label ^ (rng.random() < 0.2))
            for n, text, label in make_labelled_rows(1500, seed=5)
        ],
    )
    verdicts_df = apply_quality_rules(
        unseen, fit_ngram_model(noisy_df, noisy_df, penalty=1e-3)
    )
    means = dict(collect_rows(verdicts_df.groupBy("quality").agg(F.avg("probability"))))
    assert means == pytest.approx({0: 0.2, 1: 0.8}, abs=0.07)


def test_scoring_and_training_use_same_features(model):
    texts = pa.array(
        [text or "" for text in EDGE_CASE_TEXTS]
        + [text for _, text, _ in make_labelled_rows(10, seed=6)]
    )
    features = SparseRows(*ngram_frequencies(texts), len(model.weights))
    assert model.margins(TokenizedTexts.words(texts)) == pytest.approx(
        features @ model.weights, rel=1e-4, abs=1e-4
    )


def test_feature_extraction_memory_is_bounded_for_long_repetitive_text():
    text = " ".join([prose(random.Random(1), 500)] * 1000)
    tracemalloc.start()
    try:
        ngram_frequencies(pa.array([text]))
        assert tracemalloc.get_traced_memory()[1] < 20 * len(text)
    finally:
        tracemalloc.stop()


def test_fit_logistic_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([2.0, -1.0, 0.0])
    targets = rng.random(len(features)) < sigmoid(features @ weights)
    assert fit_logistic(features, targets, 1e-6) == pytest.approx(weights, abs=0.08)


def test_sample_labels_limits_size_deduplicates_and_drops_invalid_rows(spark, training):
    assert sample_labels(training, 7).count() == 7
    dirty_labels_df = make_df(
        spark,
        "doc_id long, quality int",
        [(1, 1), (1, 0), (2, None), (None, 1), (3, 1), (3, 1), (4, 7)],
    )
    assert sorted(collect_rows(sample_labels(dirty_labels_df, 10))) == [(1, 0), (3, 1)]


@pytest.mark.parametrize("labels", ["false", "quality = 1"])
def test_only_base_rules_apply_with_empty_or_single_class_labels(training, labels):
    verdicts_df = apply_quality_rules(
        training, fit_ngram_model(training, training.filter(labels))
    )
    ranker = ranking.fit_ranker(
        training, ranking.preferences_from_labels(training.filter(labels))
    )
    ranked_df = ranking.apply_quantile_cutoff(
        ranking.rank_documents(training, ranker), ranker
    )
    assert (
        verdicts_df.filter("kept").count()
        == ranked_df.filter("kept AND score >= 0.7").count()
        == 300
    )


def test_ranker_rejects_only_low_quality_regardless_of_class_balance(unseen, ranker):
    for corpus_df in (
        unseen,
        unseen.filter("quality = 1"),
        unseen.filter("quality = 0"),
    ):
        scored_df = ranking.apply_quantile_cutoff(
            ranking.rank_documents(corpus_df, ranker), ranker
        )
        assert scored_df.filter(
            "kept != (quality = 1) OR kept != (score >= 0.7)"
        ).isEmpty()


def test_ranker_learns_ordering_from_pairwise_preferences(spark):
    rng = random.Random(7)
    texts = [
        " ".join(f"w{n}" + "###" * (n < n_corrupted) for n in range(60))
        for n_corrupted in range(60)
    ]
    pairs = [sorted(rng.sample(range(60), 2)) for _ in range(200)] + [
        (None, 1),
        (2, 2),
        (3, 999),
    ]
    ranker = ranking.fit_ranker(
        documents(spark, texts), make_df(spark, "winner_id long, loser_id long", pairs)
    )
    ranked_df = ranking.rank_documents(documents(spark, texts[:10]), ranker)
    assert collect_rows(
        ranked_df.orderBy(F.desc("strength"), F.desc("doc_id")), "doc_id"
    ) == [(n,) for n in range(10)]


@pytest.mark.parametrize(
    ("share", "kept"), [(0, 10), (0.2, 8), (0.4, 8), (0.5, 5), (1, 0)]
)
def test_explicit_cutoff_is_exact_and_does_not_split_ties(spark, ranker, share, kept):
    ranked_df = make_df(
        spark, "strength double", [(value,) for value in (1, 2, 3, 3, 3, 4, 5, 6, 7, 8)]
    )
    assert (
        ranking.apply_quantile_cutoff(ranked_df, ranker, share)
        .filter("kept AND score >= 0.7")
        .count()
        == kept
    )


@pytest.mark.parametrize(
    ("doubt", "copies", "kept"),
    [(0.99, 1, 0), (0.99, 1000, 0), (0.6, 50, 0), (0.4, 50, 50)],
)
def test_ties_at_cutoff_are_rejected_when_likely_low_quality(
    spark, doubt, copies, kept
):
    ranker = ranking.Ranker(
        np.ones(1), SimpleNamespace(log_odds=lambda strengths: strengths)
    )
    ranked_df = make_df(
        spark,
        "strength double",
        [(float(np.log(1 / doubt - 1)),)] * copies + [(9.0,)] * 200,
    )
    scored_df = ranking.apply_quantile_cutoff(ranked_df, ranker)
    assert (
        scored_df.filter("kept").count()
        == scored_df.filter("score >= 0.7").count()
        == 200 + kept
    )


def test_scores_depend_only_on_text_and_are_valid_for_edge_cases(spark, ranker):
    documents_df = documents(
        spark, [*EDGE_CASE_TEXTS, prose(random.Random(8), 250_000)] * 2
    )
    scored_df = ranking.apply_quantile_cutoff(
        ranking.rank_documents(documents_df, ranker), ranker
    )
    scores = [score for score, in collect_rows(scored_df.orderBy("doc_id"), "score")]
    assert scores == scores[: len(scores) // 2] * 2 and scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("count", [0, 5])
def test_conflicting_columns_are_replaced_and_others_preserved(
    unseen, model, ranker, count
):
    input_df = with_extra_columns(
        unseen.limit(count), "kept", "N_WORDS", "score", "strength", "_fields", "rows"
    )
    ranked_df = ranking.apply_quantile_cutoff(
        ranking.rank_documents(input_df, ranker), ranker
    )
    for result_df in (apply_quality_rules(input_df, model), ranked_df):
        assert dict(result_df.dtypes)["kept"] == "boolean"
        assert (
            collect_rows(result_df, "_fields", "rows", "`odd.name`")
            == [("extra",) * 3] * count
        )
