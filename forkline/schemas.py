"""Explicit schemas for the input tables, so jobs can skip the schema inference pass."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maps restaurant export headers, in file order, to column names.
HEADER_TO_COLUMN = {
    "Restaurant Name": "restaurant_name",
    "City": "city",
    "Address": "address",
    "Longitude": "longitude",
    "Latitude": "latitude",
    "Cuisines": "cuisines",
    "Average Cost for two": "average_cost_for_two",
    "Aggregate rating": "aggregate_rating",
    "Votes": "votes",
}
EXPORT_COLUMNS = tuple(HEADER_TO_COLUMN.values())

# Event fields included in the flattened text stream.
STREAM_FIELDS = (
    "event",
    "timestamp",
    "city",
    "cuisine",
    "rating",
    "votes",
    "cost",
    "predicted_rating",
    "query",
    "response",
)

# Event types emitted by the app.
RECOMMENDATION = "recommendation"
RATING_PREDICTION = "rating_prediction"
CHAT_QUERY = "chat_query"
EVENT_KINDS = (RECOMMENDATION, RATING_PREDICTION, CHAT_QUERY)

DEFAULT_TOPIC = "restaurant-events"

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()
_BYTES = BinaryType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "listings": _struct(restaurant_id=_LONG, **dict.fromkeys(EXPORT_COLUMNS, _TEXT)),
    "listing_files": _struct(file_id=_LONG, delivered_at=_TIME, csv_bytes=_BYTES),
    "listing_revisions": _struct(
        revision_id=_LONG,
        restaurant_id=_LONG,
        revised_at=_TIME,
        **dict.fromkeys(EXPORT_COLUMNS, _TEXT),
    ),
    "recommend_requests": _struct(
        request_id=_LONG,
        requested_at=_TIME,
        city=_TEXT,
        budget=_LONG,
        min_rating=_DOUBLE,
        cuisine=_TEXT,
    ),
    "prediction_requests": _struct(
        prediction_id=_LONG, requested_at=_TIME, votes=_LONG, cost_for_two=_LONG
    ),
    "chat_questions": _struct(question_id=_LONG, asked_at=_TIME, question=_TEXT),
    "outbox_events": _struct(
        outbox_id=_LONG,
        queued_at=_TIME,
        event_type=_TEXT,
        topic=_TEXT,
        payload=_struct(
            event=_TEXT,
            timestamp=_TEXT,
            city=_TEXT,
            cuisine=_TEXT,
            rating=_DOUBLE,
            votes=_LONG,
            cost=_LONG,
            budget=_LONG,
            min_rating=_DOUBLE,
            results=_LONG,
            prediction=_DOUBLE,
            predicted_rating=_DOUBLE,
            query=_TEXT,
            response=_TEXT,
            sample_id=_LONG,
        ),
    ),
    "topic_messages": _struct(
        msg_offset=_LONG,
        msg_partition=_LONG,
        arrived_at=_TIME,
        msg_key=_BYTES,
        msg_value=_BYTES,
    ),
}

MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
