"""Find mentions of the catalog's cities and cuisines in user questions.

Questions and names are tokenized into alphanumeric runs and other single characters. Each name's
first token and token count identify candidate spans, which an equi-join then matches against the
full names. This avoids a cross join between questions and names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.evaluation import evaluate_once
from forkline.functions.text import folded, split_cuisines
from forkline.plans.lookup import lookup_join
from forkline.plans.stored import materialize, materialize_with_stats

_WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s){_WORD_CHARACTER}++|."), 0)


def extract_catalog_names(restaurants: DataFrame) -> DataFrame:
    """Return each normalized city and individual cuisine as `type` and `name`, with its `restaurants` count."""
    stacked = restaurants.selectExpr(
        "stack(2, 'city', city, 'cuisine', cuisines) AS (type, text)"
    )
    raw_names = F.when(F.col("type") == "city", F.array("text")).otherwise(
        split_cuisines("text")
    )
    exploded = (
        stacked.groupBy("type", "text")
        .count()
        .withColumn("piece", F.explode(raw_names))
    )
    normalized = (
        exploded.select("type", "text", "count", folded("piece").alias("name"))
        .filter("name != ''")
        .distinct()
    )
    return normalized.groupBy("type", "name").agg(F.sum("count").alias("restaurants"))


def find_mentions(questions: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return each question's whole-word name matches, excluding matches nested inside a longer one."""
    name_tokens = _tokenize(F.col("name"))
    names = materialize_with_stats(
        extract_catalog_names(restaurants), longest=F.max(F.size(name_tokens))
    )
    prefixes = names.bounding(
        names.rows.select(
            name_tokens[0].alias("token"), F.size(name_tokens).alias("length")
        ).distinct()
    )

    # Pad both ends with an empty token so every match has a preceding and a following token.
    padded_tokens = F.concat(F.lit([""]), _tokenize(folded("question")), F.lit([""]))
    distinct_questions = materialize(
        questions.select("question_id", "question").distinct()
    )
    token_windows = (
        distinct_questions.select(
            "question_id", evaluate_once(padded_tokens).alias("tokens")
        )
        .select("*", F.posexplode("tokens").alias("start", "token"))
        .filter("start > 0")
        .withColumn(
            "tokens",
            F.slice("tokens", F.col("start"), (names.figures["longest"] or 0) + 2),
        )
    )
    boundary_tokens = F.concat(F.get("tokens", 0), F.get("tokens", F.col("length") + 1))
    spans = lookup_join(token_windows, prefixes, ["token"]).filter(
        ~boundary_tokens.rlike(_WORD_CHARACTER)
    )
    name = F.array_join(F.slice("tokens", 2, F.col("length")), "").alias("name")
    matches = lookup_join(
        spans.select("question_id", "start", F.expr("start + length AS stop"), name),
        names,
        ["name"],
    )

    # A span is outermost if it ends last among the spans starting at or before it; ties go to the earliest start.
    extent = F.struct("stop", (-F.col("start")).alias("earliness"))
    is_outermost = (
        F.max(extent).over(Window.partitionBy("question_id").orderBy("start")) == extent
    )
    outermost = matches.withColumn("is_outermost", is_outermost).filter("is_outermost")
    return outermost.select("question_id", "type", "name", "restaurants").distinct()
