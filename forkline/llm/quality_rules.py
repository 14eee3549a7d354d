"""The first quality filter: fixed thresholds on exact counts and on a calibrated n-gram model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forkline.llm.batches import broadcast_model, make_text_udf, with_struct_fields
from forkline.llm.ngram_model import NgramModel
from forkline.llm.words import TokenizedTexts

SYMBOLS = "#*$%&|<>"

_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 20
    repeat_width: int = 8
    max_repeat_percent: int = 30
    min_probability: float = 0.5


def apply_quality_rules(
    documents: DataFrame,
    model: NgramModel,
    thresholds: Thresholds = Thresholds(),
    text: str = "text",
) -> DataFrame:
    """Evaluate the quality rules on each full text in one pass, without a shuffle. The added columns are:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: words covered by an n-gram of `repeat_width` words that occurs more than once in the text;
    - `base_failed`: the text has too few words, or too high a fraction of repeated words;
    - `probability` that the text is high quality, and `kept`: it passes the base rules and meets `min_probability`.

    A null text is treated as empty, and an empty text fails the minimum word count. A value exactly on
    a threshold passes. Rows are evaluated independently, so duplicate rows get identical results.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def evaluate_rules(texts: pa.Array) -> Sequence[np.ndarray]:
        words = TokenizedTexts.words(texts)
        char_counts = words.total(pc.utf8_length(words.vocabulary))
        symbol_counts = words.total(words.count_bytes(SYMBOLS))
        repeat_counts = _count_repeated_ngram_words(words, thresholds.repeat_width)
        base_failed = (words.counts < thresholds.min_words) | (
            100 * repeat_counts > thresholds.max_repeat_percent * words.counts
        )
        probability = model_broadcast.value.probabilities(words)
        is_kept = ~base_failed & (probability >= thresholds.min_probability)
        return (
            words.counts,
            char_counts,
            symbol_counts,
            TokenizedTexts.lines(texts).repeats(1),
            repeat_counts,
            base_failed,
            is_kept,
            probability,
        )

    return with_struct_fields(
        documents, make_text_udf(evaluate_rules, _OUTPUT_SCHEMA)(text)
    )


def _count_repeated_ngram_words(words: TokenizedTexts, width: int) -> np.ndarray:
    starts, ngram_ids = words.own_windows(width)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    # Each repeated n-gram contributes `width` words, capped at the start of the next to avoid double-counting overlaps.
    return words.per_text(
        repeated_starts,
        np.minimum(np.diff(repeated_starts, append=len(words.ids)), width),
    )
