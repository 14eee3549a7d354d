"""Encoding, strict decoding and routing of events. All messages, broken ones included, are made up for the tests."""

from __future__ import annotations

import json
from random import Random

from forkline.operators import events, topic_health
from forkline.schemas import DEFAULT_TOPIC, RECOMMENDATION
from tests import awkward
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_event,
    messages,
    get_physical_plan,
    collect_rows,
    make_table,
    write_parquet_file,
)


def parse_strict_json_object(payload: bytes | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads((payload or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def generate_mutated_payloads(count: int) -> list[bytes]:
    rng = Random(3)
    seed_payloads = [
        make_event("chat_query", city='a"}b', rating=-1.5e3),
        *awkward.UNUSUAL_MESSAGES,
    ]
    fragments = [bytes([byte]) for byte in b"{}[]\",:\\' \n\t0e.-x\x00\x0b\xff"] + [
        b"",
        b"{}",
        b",0]",
        b"null",
        b"/**/",
    ]
    payloads = []
    for _ in range(count):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.choice([rng.randrange(len(payload) + 1)] * 3 + [len(payload)])
            payload = (
                payload[:start]
                + rng.choice(fragments)
                + payload[start + rng.choice([0, 0, 1, 3]) :]
            )
        payloads.append(payload)
    return payloads


def test_validity_and_fields_match_strict_parser(spark):
    payloads = [
        *awkward.BROKEN_MESSAGES,
        *awkward.UNUSUAL_MESSAGES,
        b'{"_rejected": 1}',
        b"\xef\xbb\xbf{}",
    ]
    payloads += generate_mutated_payloads(4000)
    parsed = collect_rows(
        events.parse_messages(messages(spark, payloads)), "msg_offset", "valid", "city"
    )
    assert len(parsed) == len(payloads)
    for offset, valid, city in parsed:
        expected = parse_strict_json_object(payloads[offset])
        assert valid == (expected is not None), payloads[offset]
        if not isinstance(
            expected_city := (expected or {}).get("city"), (int, float, dict, list)
        ):
            assert city == expected_city, payloads[offset]


def test_messages_are_prefiltered_by_kind_and_parsed_once(spark, tmp_path):
    write_parquet_file(tmp_path / "part.parquet", "topic_messages", [])
    filtered_df = events.filter_by_kind(
        events.decode(spark.read.parquet(str(tmp_path))),
        RECOMMENDATION,
        "city",
        "event_time",
    )
    plan = get_physical_plan(filtered_df.select("city", "rating"))
    assert plan.count("from_json") == 1
    assert plan.index("Contains(lower(") < plan.index("from_json")


def test_field_usage_parses_event_fields_once(spark, awkward_dir):
    decoded_df = events.decode(
        spark.read.parquet(str(awkward_dir / "topic_messages.parquet")), fields=[]
    )
    assert (
        get_physical_plan(topic_health.profile_field_usage(decoded_df)).count(
            "from_json(MapType"
        )
        == 1
    )


def test_encoded_events_round_trip(spark):
    payload = {"city": 'Cörn "🍜"\n\\', "votes": 2**62 + 1, "rating": 0.1 + 0.2}
    outbox = [
        {
            "event_type": "Ping",
            "payload": {
                **payload,
                "prediction": float("nan"),
                "min_rating": float("inf"),
            },
        },
        {
            "event_type": "a",
            "topic": "other",
            "payload": {"event": "b", "timestamp": "noon"},
        },
        {"event_type": "", "topic": ""},
        {"event_type": None, "payload": payload},
    ]
    rows = (
        {"outbox_id": n, "queued_at": timestamp_at(1e-6), **row}
        for n, row in enumerate(outbox)
    )
    outbox_df = make_table(spark, "outbox_events", rows)
    timestamp = timestamp_at(1e-6).timestamp()
    assert [
        (*row[:3], json.loads(row[3]), *row[4:])
        for row in sorted(collect_rows(events.encode(outbox_df)))
    ] == [
        (
            0,
            DEFAULT_TOPIC,
            "Ping",
            {"event": "Ping", "timestamp": timestamp, **payload},
            "Ping",
            5,
        ),
        (1, "other", "a", {"event": "b", "timestamp": "noon"}, "b", 2),
        (2, DEFAULT_TOPIC, "", {"event": "", "timestamp": timestamp}, "", 2),
    ]


def test_route_events_formats_update_text(spark):
    updates = {
        make_event(
            "Recommendation", city="Alby", results="0"
        ): "Update trending restaurants: 0 recommendations for Alby",
        make_event(
            "recommendation", results=1234.9
        ): "Update trending restaurants: 1234 recommendations for unknown city",
        make_event(
            "recommendation", city="%s", results="many"
        ): "Update trending restaurants for %s",
        make_event("chat_query"): "Update popular queries: 'unknown query'",
        make_event(
            "rating_prediction", prediction=0.125
        ): "Update ML stats: predicted rating = 0.12",
        make_event(
            "rating_prediction", prediction=1234.375
        ): "Update ML stats: predicted rating = 1234.38",
        make_event(
            "rating_prediction", prediction=0, predicted_rating=4
        ): "Update ML stats: predicted rating = 4.00",
        make_event(
            "rating_prediction", predicted_rating=0
        ): "Update ML stats: predicted rating = 0.00",
        make_event("rating_prediction", prediction=0): "Update ML stats",
        make_event(" Ping"): "Unhandled analytics event type:  ping",
        make_event(None): "Unhandled analytics event type: ",
    }
    routed_df = events.route_events(events.decode(messages(spark, [*updates, b"[]"])))
    assert sorted(collect_rows(routed_df, "msg_offset", "update_text")) == list(
        enumerate(updates.values())
    )


def test_offset_gaps_are_counted_across_bitmap_word_boundaries(spark):
    rng = Random(5)
    partitions = [
        [7],
        [63, 64],
        [63, 65],
        [63, 128],
        list(range(-70, 200)),
        sorted(rng.sample(range(1000), 800)),
    ]
    rows = (
        {"msg_partition": n, "msg_offset": offset}
        for n, offsets in enumerate(partitions)
        for offset in offsets
    )
    expected = [
        (
            n,
            len(offsets),
            offsets[0],
            offsets[-1],
            sum(b - a > 1 for a, b in zip(offsets, offsets[1:], strict=False)),
        )
        for n, offsets in enumerate(partitions)
    ]
    assert_same_rows(
        collect_rows(
            topic_health.compute_offset_ranges(
                make_table(spark, "topic_messages", rows)
            )
        ),
        expected,
    )
