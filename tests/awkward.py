"""A small edge-case dataset. All data, including the malformed text, is synthetic.

A third of the rows share one hot key, values cover every boundary of the cleaning rules, and
timestamps span the start of daylight saving time in Central Europe.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from postlake.entities import ENTITIES, Entity
from tests.support import write_dataset

HOT_KEY = 7
KEYS = [*range(60), -5, 2**31, 2**53 + 1, 2**63 - 1, -(2**63)]
BASE_TIME = datetime(2024, 3, 31, 0, 30)

TIMES = [
    "03/26/2023, 02:30:00",
    "12/31/2019, 23:59:59",
    "02/29/2020, 00:00:00",
    "01/01/2021, 12:00:00",
    "06/15/0987, 01:02:03",
    "02/29/2021, 00:00:00",
    "01/01/2020, 24:00:00",
    "01/01/2020, 23:59:60",
    "01/01/0000, 00:00:00",
    "3/6/2023, 10:00:00",
    "01/01/2020, 10:00:00\n",
    "2023-01-02T03:04:05",
    "2023",
]
VALID_DEGREES = [
    "0",
    "-0.5",
    "1.5",
    " 2.25 ",
    "90",
    "-90",
    "179.5",
    "180",
    "-180",
    "1e1",
    "+.5",
    "3.",
]
INVALID_DEGREES = [
    "181",
    "1e300",
    "1e999",
    "NaN",
    "Infinity",
    "n/a",
    "1,5",
    "1d",
    "\t1",
]
TEXTS = [
    "plain",
    ' "quoted", \\ ',
    "two\r\nlines\rand\ttab",
    "é🌿",
    '{"index": 1}',
    'a":1.50,',
    " ",
]
FIELD_VALUES = {
    "unique_id": [f"id-{number}" for number in range(900)],
    "title": [*TEXTS, "No Title Data Available", "no title data available"],
    "description": [*TEXTS, "No description available Story format", "word " * 6000],
    "poster_name": ["Ada", "ada", "Ada ", "Zoë", "￮", "🌿", "User Info Error"],
    "follower_count": [
        *("0", "450", "2k", "2.0k", "2000", "1.1k", "3M", "0.0025M", "3000000000"),
        *(
            "12K",
            "1,200",
            "-1",
            " 5k",
            "5k\n",
            "k",
            "1.k",
            "1e3",
            "٣",
            "User Info Error",
        ),
    ],
    "is_image_or_video": ["image", "video", "Video", "story"],
    "image_src": [
        *(f"id-{number}" for number in range(600)),
        *["Image src error."] * 300,
    ],
    "downloaded": ["1", "0", "yes", " 1"],
    "save_location": [
        "Local save in /a",
        "Local save in Local save in /b",
        "Local save in ",
        "/c",
    ],
    "category": ["art", "Art", "art ", "café", "￮", "🌿"],
    "timestamp": TIMES[:5] * 2 + TIMES,
    "latitude": VALID_DEGREES * 2 + INVALID_DEGREES,
    "longitude": VALID_DEGREES * 2 + INVALID_DEGREES,
    "country": ["Île", "Ile", "ile", "Korvia, Republic of", " "],
    "first_name": ["Ann", "Ann ", "Éa"],
    "last_name": ["O'Bo", "Li"],
    "age": [
        *(
            "17",
            "18",
            "24",
            "25",
            "35",
            "36",
            "50",
            "51",
            "-1",
            " 31 ",
            "+40",
            "2147483647",
        ),
        *("2147483648", "31.0", "31 years", "\t31", "n/a"),
    ],
    "date_joined": TIMES[:5] * 2 + TIMES,
}
TAGS = [
    "a",
    " a",
    "a ",
    "A",
    "b b",
    "",
    " ",
    "\tc",
    "🌿",
    "￮",
    *(f"t{n}" for n in range(25)),
]
SOURCE_TIMES = [
    datetime(2023, 3, 26, 2, 30, 0, 999_999),
    datetime(2019, 12, 31, 23, 59, 59),
    None,
]
SOURCE_VALUES = {
    "downloaded": [0, 1, None],
    "age": [17, 25, 60, -1, 999, None],
    "latitude": [0.0, -12.3456, 1e-7, 91.0, None],
    "longitude": [179.99, -0.5, None],
    "timestamp": SOURCE_TIMES,
    "date_joined": SOURCE_TIMES,
}


def write_edge_case_dataset(output_dir: Path) -> str:
    rng = Random(1)
    return write_dataset(
        output_dir,
        **{entity.raw_table: _generate_raw_rows(rng, entity) for entity in ENTITIES},
        **{
            entity.source_table: _generate_source_rows(rng, entity)
            for entity in ENTITIES
        },
        topic_lines=_generate_topic_lines(rng),
        stream_records=_generate_stream_records(rng),
        gateway_requests=[
            _random_request(rng, request_id) for request_id in range(250)
        ],
    )


def _random_value(rng: Random, field: str) -> str | None:
    if rng.random() < 0.12:
        return rng.choice([None, ""])
    if field != "tag_list":
        return rng.choice(FIELD_VALUES[field])
    tags = ",".join(rng.choices(TAGS, k=rng.randrange(1, 6)))
    return rng.choice([tags] * 9 + ["N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e"])


def _random_record(rng: Random, entity: Entity) -> dict:
    key = HOT_KEY if rng.random() < 1 / 3 else rng.choice([*KEYS, None, None])
    return {
        entity.key: key,
        **{field: _random_value(rng, field) for field in entity.raw_fields[1:]},
    }


def _generate_raw_rows(rng: Random, entity: Entity) -> list[dict]:
    rows = [_random_record(rng, entity) for _ in range(200)]
    return [*rows, *rng.choices(rows, k=40), {}, {}]


def _generate_source_rows(rng: Random, entity: Entity) -> list[dict]:
    typed_fields = [field for field in entity.raw_fields if field in SOURCE_VALUES]
    return [
        _random_record(rng, entity)
        | {entity.key: key}
        | {field: rng.choice(SOURCE_VALUES[field]) for field in typed_fields}
        for key in rng.sample(KEYS, len(KEYS) - 4)
    ]


def _random_json_record(rng: Random, entity: Entity) -> dict:
    record = _random_record(rng, entity)
    key = record[entity.key]
    record[entity.key] = rng.choice(
        [key] * 20 + [str(key)] * 4 + [7.0, 2**63, "n/a", True, [7]]
    )
    if rng.random() < 0.2:
        numeric_field = {"pin": "follower_count", "geo": "latitude", "user": "age"}[
            entity.topic
        ]
        record[numeric_field] = rng.choice([30, 12.5, -1])
    if rng.random() < 0.1:
        del record[rng.choice(entity.raw_fields)]
    if rng.random() < 0.2:
        record |= {
            "weight": rng.choice([1, 2.5]),
            "sender": {"index": 1, "ind": 1, "country": "nested"},
            "flags": [1, "x"],
            "promoted": False,
            "drifting": rng.choice([True, "true", {}, "{}"]),
            "quoted": "12",
            "Country": None,
            "odd.name:": 1,
        }
    return dict(rng.sample(list(record.items()), len(record)))


def _random_json_text(rng: Random, value: object) -> str:
    text = json.dumps(value, ensure_ascii=rng.random() < 0.5)
    malformed_texts = [
        text[: rng.randrange(len(text))],
        f"{text} x",
        text * 2,
        f"[{text}]",
    ]
    return rng.choice(
        [text] * 60
        + [f" {text} ", *malformed_texts, "null", "12", "", "  ", "\t", "{}"]
    )


def _random_timestamp(rng: Random) -> datetime:
    return BASE_TIME + timedelta(
        minutes=5 * rng.randrange(48), microseconds=rng.choice([0, 0, 1])
    )


def _generate_topic_lines(rng: Random) -> list[dict]:
    offsets = [*rng.sample(range(900), 500), -70, 2**24, 2**44 + 63, 2**62]
    lines = []
    for offset in offsets:
        entity = rng.choice(ENTITIES)
        lines.append(
            {
                "topic": rng.choice([entity.topic] * 30 + ["audit"]),
                "partition_id": rng.choice([0, 0, 0, 1, 12]),
                "line_offset": offset,
                "produced_at": _random_timestamp(rng),
                "line": rng.choice(
                    [_random_json_text(rng, _random_json_record(rng, entity))] * 40
                    + [None]
                ),
            }
        )
    return [*lines, *rng.choices(lines, k=30)]


def _generate_stream_records(rng: Random) -> list[dict]:
    records = []
    for sequence_number in rng.sample(range(2**60, 2**60 + 10**6), 600):
        entity = rng.choice(ENTITIES)
        data = _random_json_text(rng, _random_json_record(rng, entity)).encode()
        invalid_utf8 = b'{"index": 1, "ind": 1, "title": "\xff"}'
        records.append(
            {
                "sequence_number": sequence_number,
                "stream_name": rng.choice([entity.topic] * 30 + ["audit"]),
                "partition_key": f"{entity.topic}-data",
                "arrived_at": _random_timestamp(rng),
                "data": rng.choice([data] * 50 + [invalid_utf8]),
            }
        )
    return records


def _random_request(rng: Random, request_id: int) -> dict:
    entity = rng.choice(ENTITIES)
    record = _random_json_record(rng, entity)
    invalid_payloads = [None, 5, [record], json.dumps(record)]
    if request_id % 2:
        method, path = "POST", f"/topics/{entity.topic}"
        elements = [
            {"value": value} for value in [record] * 8 + [{}, *invalid_payloads]
        ]
        elements += [{}, 5, None, json.dumps({"value": record})]
        records = rng.choices(elements, k=rng.randrange(5))
        body = {"records": rng.choice([records] * 9 + [{"value": record}, None, "[]"])}
    else:
        method = "PUT"
        path = f"/streams/{entity.topic}/record"
        body = {
            "StreamName": rng.choice(
                [f"streaming-{entity.topic}", "streaming-pin", "", None]
            ),
            "Data": rng.choice([record] * 8 + invalid_payloads),
            "PartitionKey": rng.choice([f"{entity.topic}-data", 17, None]),
        }
    return {
        "request_id": request_id,
        "received_at": _random_timestamp(rng),
        "http_method": rng.choice([method] * 15 + [method.lower(), "GET"]),
        "url_path": rng.choice([path] * 15 + [f"{path}/", "/health"]),
        "body": rng.choice([_random_json_text(rng, body)] * 30 + [None]),
    }
