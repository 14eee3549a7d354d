"""Small edge-case input tables: nulls, missing-value markers, ties, duplicates, late rows and malformed messages.

All content, including the chat questions and corrupted messages, is synthetic test data.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

from tests.support import timestamp_at, export_bytes, write_parquet_file

CITIES = ["Alby"] * 6 + [
    "Brill",
    "Brill",
    "Cörn",
    "alby",
    " Alby",
    "Al  by",
    "Soup",
    "Ａ",
    "\U0001f35c",
]
CUISINES = [
    "North Indian",
    "South Indian",
    "Soup",
    "Soup",
    "Pie (Hot)",
    "soup",
    "Éclair",
    "",
]
MISSING_VALUES = [None, "", "NA", "nan", "#N/A N/A"]
PATTERNS = [
    "All",
    "All",
    None,
    "",
    "Soup",
    "^Soup$",
    "Indian|soup",
    "Pie (Hot)",
    "Pie (",
    "[a-c]lair",
    "Nothing",
]
QUESTIONS = [
    "BEST city",
    "cheap  popular",
    "Cheap popular ",
    "capacity",
    "popular",
    "when do you open",
    " ",
    "",
    None,
]
QUESTIONS += ["North  Indian in ALBY?", "soup, not albyville"]
KINDS = ["recommendation"] * 4 + [
    "Rating_Prediction",
    "rating_prediction",
    "chat_query",
    "CHAT_QUERY",
    "ping",
]
BROKEN_MESSAGES = [
    None,
    b"",
    b" ",
    b"null",
    b"[{}]",
    b'{"event": "recommendation", "city": "Alby"',
    b"{'event': 'chat_query'}",
    b'{"event": "chat_query"} {}',
    b'{"event": "chat_query",}',
    b'{"event": "recommendation", "rating": NaN}',
    b'{"event": "recommendation", "city": "C\xf6rn"}',
]
UNUSUAL_MESSAGES = [
    b"{}",
    b' {"event": null, "extra": {"city": "Nested", "list": [1, {"a": "}"}]}, "flag": true}\n',
    b'{"event": "chat_query", "event": "recommendation", "city": 1, "city": "Alby", "City": "Brill"}',
    b'{"event": "\\u0072ecommendation", "city": "Alby", "cuisine": "Soup", "timestamp": 1772409600}',
]
_DAYS = 3


def _random_cells(rng: Random) -> dict[str, str | None]:
    choices = {
        "restaurant_name": [
            "Plain Place",
            "plain  place",
            'The "Oven"',
            "Café Böhm",
            "A\\B",
        ],
        "city": CITIES,
        "address": [
            "1 Main Street",
            "1 MAIN STREET ",
            "2, Side\nRoad",
            "3 Long\r\nLane",
        ],
        "longitude": [
            "10",
            "10.001",
            "10.01",
            "179.999",
            "-179.999",
            "0",
            "200",
            "east",
        ],
        "latitude": ["50", "50", "50.001", "0", "95"],
        "cuisines": [
            ", ".join(rng.choices(CUISINES, k=size)) for size in (1, 1, 2, 2, 3, 5)
        ]
        + ["Soup,Pie"],
        "average_cost_for_two": [
            "500",
            "500",
            " 500.00 ",
            "1e3",
            "900",
            "0",
            "-5",
            "2500",
            "1,200",
            "¤450",
        ],
        "aggregate_rating": [
            "4",
            "4.0",
            "4.5",
            "3.5",
            "3.6",
            "5.",
            "0",
            "-1",
            "4.1/5",
            "pending",
        ],
        "votes": ["0", "1", "10", "10", "+20", "300", "7", "-1", "1e999", "1,000"],
    }
    return {
        column: rng.choice(MISSING_VALUES if rng.random() < 0.02 else values)
        for column, values in choices.items()
    }


def _random_export(rng: Random) -> bytes:
    records = [list(_random_cells(rng).values()) for _ in range(rng.choice([0, 1, 30]))]
    records = [cells for cells in records if max(cells[1] or " ") < "Ā"]
    ragged_rows = [
        rng.choice([cells] * 12 + [cells[:4], [*cells, "extra"], []])
        for cells in records
    ]
    return export_bytes(ragged_rows, rng.choice(["\n", "\r\n"]))


def _random_event(rng: Random, event_time: float) -> bytes:
    formatted_time = timestamp_at(event_time).strftime("%Y-%m-%d %H:%M:%S")
    choices = {
        "event": KINDS,
        "timestamp": [timestamp_at(event_time).timestamp(), formatted_time] * 5
        + ["2026-02-30 10:00:00", 1772409600000, "soon"],
        "city": [*CITIES, "", "Nowhere", "unknown city"],
        "cuisine": [*CUISINES, "Soup, Soup, "],
        "rating": [4, 3.25, "4.5", "high"],
        "votes": [10, 10.0, "1", 2.5, True],
        "cost": [500, "1e3", 0],
        "budget": [1000, "500", 1],
        "min_rating": [3.5, 0, 4.5],
        "results": [0, 3, "20", 7.9, -0.5],
        "prediction": [0, 0.125, 4.375, "3.1", 2.675],
        "predicted_rating": [0, 4.2],
        "query": [*QUESTIONS, "100% 'sure'"],
    }
    return json.dumps(
        {
            name: rng.choice(values)
            for name, values in choices.items()
            if rng.random() < 0.9
        }
    ).encode()


def write_tables(output_dir: Path) -> None:
    rng = Random(7)

    def random_time() -> float:
        return rng.randrange(_DAYS * 86_400) + 0.5

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    requests = [
        {
            "request_id": n,
            "requested_at": timestamp_at(random_time()),
            "city": rng.choice([*CITIES, None, "Nowhere"]),
            "budget": rng.choice([1000, 1000, 500, 5000, -10, None]),
            "min_rating": rng.choice([3.5, 0.0, 0.0, 4.5, 5.5, None, float("nan")]),
            "cuisine": rng.choice(PATTERNS),
        }
        for n in range(120)
    ]
    event_times = [random_time() for _ in range(500)]
    messages = [
        (
            time + rng.choice([1, 1, 1, 3599.5, 3600, 90_000, -7200]),
            _random_event(rng, time),
        )
        for time in event_times
    ]
    for request in requests[:80]:
        time = request["requested_at"].timestamp() + rng.choice([-1, 0, 5, 60, 61])
        search_params = {
            name: request[name] for name in ("city", "budget", "min_rating")
        }
        value = json.dumps(
            {
                "event": "recommendation",
                "timestamp": time,
                "results": 5,
                **search_params,
            }
        ).encode()
        messages.append((time - timestamp_at(0).timestamp() + 2, value))
    messages += [(random_time(), value) for value in BROKEN_MESSAGES + UNUSUAL_MESSAGES]
    messages += [
        (arrival_time + 30, value)
        for arrival_time, value in rng.choices(messages, k=60)
    ]
    matching_event = {
        "event": "rating_prediction",
        "timestamp": timestamp_at(7200).timestamp(),
        "votes": 7,
        "cost": 700,
    }
    messages.append((7201, json.dumps(matching_event).encode()))
    offsets = sorted(rng.sample(range(60, 60 + len(messages) + 30), len(messages)))
    exports = [_random_export(rng) for _ in range(8)]

    tables = {
        "listings": [
            {"restaurant_id": 3 * n, **_random_cells(rng)} for n in range(500)
        ],
        "listing_files": [
            {"file_id": n, "delivered_at": timestamp_at(n), "csv_bytes": content}
            for n, content in enumerate([None, b"", *exports, max(exports, key=len)])
        ],
        "listing_revisions": with_duplicates(
            [
                {
                    "revision_id": n,
                    "restaurant_id": rng.choice([None, 3, 3, 3, *range(20)]),
                    "revised_at": rng.choice(
                        [
                            None,
                            timestamp_at(0),
                            timestamp_at(0),
                            timestamp_at(60),
                            timestamp_at(120),
                        ]
                    ),
                    **_random_cells(rng),
                }
                for n in range(80)
            ]
        ),
        "recommend_requests": with_duplicates(requests),
        "prediction_requests": with_duplicates(
            [
                {
                    "prediction_id": n,
                    "requested_at": timestamp_at(n // 2),
                    "votes": votes,
                    "cost_for_two": 500,
                }
                for n, votes in enumerate([None, *range(20)])
            ]
            # One event matches all of these requests, so the unmatched ones above stand out as an outage.
            + [
                {
                    "prediction_id": n,
                    "requested_at": timestamp_at(7200),
                    "votes": 7,
                    "cost_for_two": 700,
                }
                for n in range(100, 300)
            ]
        ),
        "chat_questions": with_duplicates(
            [
                {
                    "question_id": n,
                    "asked_at": timestamp_at(random_time()),
                    "question": rng.choice(QUESTIONS),
                }
                for n in range(60)
            ]
        ),
        "outbox_events": [],
        "topic_messages": [
            {
                "msg_partition": int(offset % 31 == 0),
                "msg_offset": offset,
                "arrived_at": timestamp_at(time),
                "msg_value": value,
            }
            for offset, (time, value) in zip(
                offsets, sorted(messages, key=lambda message: message[0]), strict=True
            )
        ],
    }
    for name, rows in tables.items():
        write_parquet_file(output_dir / f"{name}.parquet", name, rows)
