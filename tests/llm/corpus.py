"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forkline.llm.words import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no\u00a0break\u2003or\x1cseparator",
    "İstanbul ΟΔΟΣ straße 😀 漢字 e\u0301",
    "nul\x00inside a word",
    "a\n\na\n \n \na\r\na \nb",
    "x" * 70_000,
]

_SYLLABLES = "ba ke li mo nu ra se ti vo wen dor an".split()
_FUNCTION_WORDS = "the of and to a in that is".split()


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def prose(rng: random.Random, length: int) -> str:
    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(
            ["", "", "", "", ",", "."]
        )

    return " ".join(random_word() for _ in range(length))


def junk(rng: random.Random, length: int) -> str:
    words = prose(rng, length).split()
    corrupted_texts = (
        " ".join(word + rng.choice("#$%*") * 3 for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
    )
    return rng.choice(corrupted_texts)


def make_labelled_rows(count: int, seed: int) -> list[tuple[int, str, int]]:
    """Generate (id, text, quality label) rows, one in five of them low quality."""
    rng = random.Random(seed)
    return [
        (n, (prose if n % 5 else junk)(rng, rng.randint(30, 150)), int(n % 5 > 0))
        for n in range(count)
    ]


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, a column whose name needs quoting, and a non-comparable map column."""
    extra_columns = dict.fromkeys([*names, "odd.name"], F.lit("extra"))
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("k"), F.lit(1))})
