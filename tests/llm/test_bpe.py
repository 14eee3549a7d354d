"""Tests for BPE with forced boundaries, using the `tokenizers` library as the reference."""

from __future__ import annotations

import json
import os
import random
import time
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forkline.llm.bpe import Vocabulary, decode_ids, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    prose,
    with_extra_columns,
)
from tests.support import get_physical_plan, collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\x85\x1c'sStΣİß1½é\u0301<|",
    "'ll",
    "  ",
    "</w>",
    "aaa",
    "<|endoftext|>",
    "the",
]
EDGE_CASE_FRAGMENTS += [" Größe", "í", ".", "?!"]


def get_tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def both(request):
    return Vocabulary(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


@pytest.fixture(scope="module")
def word_ends():
    return Vocabulary(get_tokenizer_path("word_bpe_49k"))


def expected(reference_tokenizer, texts):
    ids = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    return ids, [
        reference_tokenizer.decode(sequence, skip_special_tokens=False)
        for sequence in ids
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    vocabulary, reference_tokenizer = both
    ids = vocabulary.encode(pa.array(texts))
    assert (
        ids.to_pylist(),
        vocabulary.decode(ids, vocabulary.has_decoder).to_pylist(),
    ) == expected(reference_tokenizer, texts)


def test_splits_words_only_at_forced_boundaries(word_ends):
    fragments, offsets = word_ends.fragments(["hello", "ab1c"])
    assert list(map(len, fragments.to_pylist())) == [5, 2, 1, 1] and list(offsets) == [
        0,
        1,
        4,
    ]


def test_encodes_long_words_without_forced_boundaries_in_near_linear_time(both):
    vocabulary, reference_tokenizer = both
    rng = random.Random(2)
    words = [
        "".join(rng.choices("etaoinshrdlu", k=length))
        for length in (400_000, 3, 700, 150, 150)
    ]
    texts = [
        " ".join(words),
        words[2] + "z" * 999 + words[3],
        "".join(rng.choices("acgt", k=5000)),
    ]
    start_time = time.process_time()
    ids = vocabulary.encode(pa.array(texts)).to_pylist()
    assert time.process_time() - start_time < 8
    assert ids == expected(reference_tokenizer, texts)[0]


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(spark, both):
    vocabulary, reference_tokenizer = both
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 450_000),
        "".join(rng.choices("etaoin", k=20_000)),
        *EDGE_CASE_TEXTS,
    ]
    df = with_extra_columns(
        documents(spark, texts), "token_ids", "n_tokens", "decoded"
    ).coalesce(1)
    result_df = decode_ids(encode_texts(df, vocabulary), vocabulary)
    expected_rows = [
        (ids, len(ids), decoded, "extra")
        for ids, decoded in zip(*expected(reference_tokenizer, texts))
    ]
    assert (
        collect_rows(result_df, "token_ids", "n_tokens", "decoded", "`odd.name`")
        == expected_rows
    )
    round_trip_df = encode_texts(df.limit(8), vocabulary, round_trip=True)
    assert (
        collect_rows(round_trip_df, "token_ids", "n_tokens", "decoded", "`odd.name`")
        == expected_rows[:8]
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert decode_ids(encode_texts(df.limit(0), vocabulary), vocabulary).isEmpty()


def test_readable_decoding_restores_words_and_skips_unknown_ids(spark, word_ends):
    ids = word_ends.encode(pa.array(["Héllo  World"]))[0].as_py()
    df = make_df(
        spark,
        "token_ids array<int>",
        [(ids,), (None,), ([-1, None, *ids, 10**6],), ([],)],
    )
    assert (
        collect_rows(decode_ids(df, word_ends, readable=True), "decoded")
        == [("héllo world",), ("",)] * 2
    )


def test_rejects_unsupported_model_options(tmp_path):
    spec = json.loads(
        Path(get_tokenizer_path("word_bpe_49k")).read_text(encoding="utf-8")
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        Vocabulary(str(tmp_path / "other.json"))
