"""Encode, decode and route application events in both batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from forkline.functions import strict_json
from forkline.functions.evaluation import evaluate_once
from forkline.functions.numbers import if_finite, number, to_exact_bigint
from forkline.functions.text import null_if_empty
from forkline.functions.times import event_time
from forkline.schemas import (
    CHAT_QUERY,
    DEFAULT_TOPIC,
    EVENT_KINDS,
    MESSAGE_ID_COLUMNS,
    RATING_PREDICTION,
    RECOMMENDATION,
    STREAM_FIELDS,
)

TEXT_FIELDS = ("city", "cuisine", "query", "response")
NUMBER_FIELDS = (
    "rating",
    "votes",
    "cost",
    "budget",
    "min_rating",
    "results",
    "prediction",
    "predicted_rating",
    "sample_id",
)
PAYLOAD_FIELDS = (*TEXT_FIELDS, *NUMBER_FIELDS)
ROUTED_FIELDS = ("city", "query", "results", "prediction", "predicted_rating")
_MESSAGE_TEXT_SQL = "string(msg_value)"
_COUNT_FIELDS = ("votes", "results", "sample_id")

# Placeholders for a missing city or query, and templates for the router's update messages.
UNKNOWN_CITY = "unknown city"
UNKNOWN_QUERY = "unknown query"
_TRENDING_WITH_RESULTS_TEMPLATE = (
    "Update trending restaurants: %s recommendations for %s"
)
_TRENDING_TEMPLATE = "Update trending restaurants for %s"
_POPULAR_QUERY_TEMPLATE = "Update popular queries: '%s'"
_ML_STATS_WITH_RATING_TEMPLATE = "Update ML stats: predicted rating = %s"
_ML_STATS_MESSAGE = "Update ML stats"
_UNHANDLED_EVENT_TEMPLATE = "Unhandled analytics event type: %s"


def to_outbox_rows(
    df: DataFrame, kind: str, id_expr: str, time_expr: str, payload_exprs: Sequence[str]
) -> DataFrame:
    """Convert each row to an outbox event of the given kind for the default topic, using the given SQL expressions."""
    return df.selectExpr(
        f"{id_expr} AS outbox_id",
        f"{time_expr} AS queued_at",
        "string(NULL) AS topic",
        f"struct({', '.join(payload_exprs)}) AS payload",
    ).withColumn("event_type", F.lit(kind))


def encode(outbox: DataFrame, default_topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Serialize outbox rows to JSON messages keyed by event type, dropping rows without one.

    Each object contains `event`, `timestamp` in epoch seconds, and the payload fields, which may
    override those two. Null, NaN and infinite values are omitted.
    """
    json_columns = {
        "event": F.expr("string(NULL)"),
        "timestamp": F.expr("string(NULL)"),
    }
    for field in outbox.schema["payload"].dataType:
        to_column = (
            if_finite if isinstance(field.dataType, (DoubleType, FloatType)) else F.expr
        )
        json_columns[field.name] = to_column(f"queued.payload.`{field.name}`")
    extra_fields = [
        f"`{name}`" for name in json_columns if name not in ("event", "timestamp")
    ]

    def build_json_expr(time_expr: str) -> str:
        fields = ", ".join(
            ["sent_event AS event", f"{time_expr} AS timestamp", *extra_fields]
        )
        return f"to_json(struct({fields}), map('ignoreNullFields', 'true'))"

    epoch_seconds = "cast(unix_micros(queued.queued_at) * 0.000001BD AS DECIMAL(20, 6))"
    return (
        outbox.filter("event_type IS NOT NULL")
        .withColumn("topic", F.coalesce(null_if_empty("topic"), F.lit(default_topic)))
        .selectExpr("struct(*) AS queued")
        .withColumns(json_columns)
        .selectExpr("*", "coalesce(event, queued.event_type) AS sent_event")
        .selectExpr(
            "queued.outbox_id",
            "queued.topic",
            "queued.event_type AS msg_key",
            f"if(timestamp IS NULL, {build_json_expr(epoch_seconds)}, {build_json_expr('timestamp')}) AS msg_value",
            "sent_event",
            " + ".join(["2", *(f"int({name} IS NOT NULL)" for name in extra_fields)])
            + " AS field_count",
        )
    )


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Add `valid`, `kind`, `event_time` and the typed payload fields to every message.

    A message is valid if it is exactly one UTF-8 encoded JSON object; otherwise the other added
    columns are null. Fields are parsed as strings first to support producers that quote numbers.
    Spark cannot prune the parser's schema, so pass only the `fields` you need for faster parsing.
    """
    typed_columns = {
        "valid": F.expr("fields IS NOT NULL"),
        "kind": F.expr("lower(fields.event)"),
        "event_time": event_time("fields.timestamp"),
        **{
            name: (number if name in NUMBER_FIELDS else F.expr)(f"fields.{name}")
            for name in fields
        },
    }
    return (
        _with_text_fields(messages, ["event", "timestamp", *fields])
        .withColumns(typed_columns)
        .drop("fields")
    )


def decode(messages: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS) -> DataFrame:
    """Parse messages and keep the valid ones. Most operators accept this result or the event archive as `events`."""
    return parse_messages(messages, fields).filter("valid")


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Extract the ten stream fields as string columns, all null for an invalid message."""
    parsed = _with_text_fields(messages, STREAM_FIELDS)
    fields = (
        strict_json.restore_overflow_number(
            F.col("fields")[name], _MESSAGE_TEXT_SQL
        ).alias(name)
        for name in STREAM_FIELDS
    )
    return parsed.select(*MESSAGE_ID_COLUMNS, *fields)


def _with_text_fields(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add a `fields` struct with the named fields as strings. The struct is null for an invalid message."""
    parsed = messages.withColumn(
        "fields",
        evaluate_once(strict_json.parse_leading_object(_MESSAGE_TEXT_SQL, field_names)),
    )
    return parsed.withColumn(
        "fields",
        evaluate_once(strict_json.validate_single_object(_MESSAGE_TEXT_SQL, "fields")),
    )


def filter_by_kind(events: DataFrame, kind: str, *required_fields: str) -> DataFrame:
    """Return events of the given kind whose required fields are all non-null.

    A message can match only if its raw text contains the kind or a Unicode escape. Spark pushes
    this cheap predicate below the parser, so most messages of other kinds are never parsed.
    """
    if "msg_value" in events.columns:
        text = F.expr("lower(string(msg_value))")
        events = events.filter(
            F.contains(text, F.lit(kind))
            | F.expr(r"contains(string(msg_value), r'\u')")
        )
    return events.filter(F.col("kind") == kind).dropna(
        subset=["kind", *required_fields]
    )


def to_archive_rows(parsed: DataFrame) -> DataFrame:
    """Project parsed events to the archive schema, casting count fields to bigint."""
    typed_events = parsed.withColumns(
        {name: to_exact_bigint(name) for name in _COUNT_FIELDS}
    )
    return typed_events.select(
        *MESSAGE_ID_COLUMNS, "arrived_at", "kind", "event_time", *PAYLOAD_FIELDS
    )


def invalid_reason() -> Column:
    """Return the reason a parsed message is not a valid JSON object, or null if it is valid."""
    return F.expr("""CASE WHEN valid THEN NULL
                WHEN coalesce(length(msg_value), 0) = 0 THEN 'empty'
                WHEN NOT is_valid_utf8(string(msg_value)) THEN 'not_utf8'
                ELSE 'not_object' END""")


def get_dead_letters(parsed: DataFrame) -> DataFrame:
    """Return messages that event analytics cannot use, with the first matching reason and their raw bytes."""
    event_error = F.expr(f"""CASE WHEN kind IS NULL THEN 'no_event'
                 WHEN kind NOT IN {EVENT_KINDS} THEN 'unknown_event'
                 WHEN event_time IS NULL THEN 'no_time' END""")
    reason = F.coalesce(invalid_reason(), event_error).alias("reason")
    return parsed.select(*MESSAGE_ID_COLUMNS, reason, "msg_value").filter(
        "reason IS NOT NULL"
    )


def kind_or_empty() -> Column:
    """Return the `kind` column with nulls replaced by an empty string."""
    return F.expr("coalesce(kind, '') AS kind")


def predicted_value() -> Column:
    """Return a prediction event's rating from either of the two field names that producers use."""
    return F.expr("coalesce(prediction, predicted_rating)")


def route_events(events: DataFrame) -> DataFrame:
    """Map each event to the analytics update message for its kind."""
    template_values = events.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "coalesce(kind, '') AS kind",
        f"coalesce(city, '{UNKNOWN_CITY}') AS city",
        f"coalesce(query, '{UNKNOWN_QUERY}') AS query",
        "format_number(results - results % 1, '0') AS results",
        # The router treats a prediction of 0 as missing.
        "format_number(if(prediction != 0, prediction, predicted_rating), '0.00') AS rating",
    )
    kind = F.col("kind")
    trending_text = F.when(
        F.isnull("results"), F.format_string(_TRENDING_TEMPLATE, "city")
    )
    ml_stats_text = F.when(F.isnull("rating"), _ML_STATS_MESSAGE)
    update_text = (
        F.when(
            kind == RECOMMENDATION,
            trending_text.otherwise(
                F.format_string(_TRENDING_WITH_RESULTS_TEMPLATE, "results", "city")
            ),
        )
        .when(kind == CHAT_QUERY, F.format_string(_POPULAR_QUERY_TEMPLATE, "query"))
        .when(
            kind == RATING_PREDICTION,
            ml_stats_text.otherwise(
                F.format_string(_ML_STATS_WITH_RATING_TEMPLATE, "rating")
            ),
        )
        .otherwise(F.format_string(_UNHANDLED_EVENT_TEMPLATE, "kind"))
    )
    return template_values.select(
        *MESSAGE_ID_COLUMNS, "kind", update_text.alias("update_text")
    )
