"""Tests for strict JSON parsing against Python's parser, using synthetic malformed inputs."""

import json
from random import Random

import pytest

from postlake.functions.json_text import (
    add_type_markers,
    parse_object,
    parse_text_fields,
    remove_type_markers,
)
from postlake.functions.values import parse_decimal, parse_integer
from postlake.operators.envelopes import unwrap_stream_records, unwrap_topic_records
from postlake.sources.tables import SCHEMAS
from tests.support import evaluate_column_function

SAMPLES = [
    '{"a": 1.50, "b": "x\\"y\\\\", "c": [1, {"d": null}], "e": true}',
    '{"b":-0,"a":"\\u00e9 \\"a\\":1e3,","z":{"y":"#1"}}',
    '{"a":12345678.90e-2,"b":"\'"}',
]
EDGE_CASES = [
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1},',
        '{"a":1}]',
        '[{"a":1}]',
    ),
    *(
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":1.}',
        '{"a":+1}',
        '{"a":"x\ty"}',
    ),
    *('{"a":"x\\q,"b":1}', '{"a":1}],"x":[1', '{"a":1,"a":2}', '{"A":1}', "{}", " {} "),
    '{"index":1,"title":"a"},{"index":2}],"more":[1',
    '{"index":3,"title":"b"},null],"closed":true} junk',
    '{"records":[{"value":{"index":1}}]},{}],"x":[1',
    *(
        '{}],"values":[{"index":4}',
        "{},{}]}",
        '{},{}],"damaged":null,"x":[1',
        "{1:2}",
        "{1,2}",
    ),
    *("null", "5", '""', "[]", "", " "),
]


def generate_mutated_json(count=4000):
    rng = Random(2)
    for _ in range(count):
        chars = list(rng.choice(SAMPLES))
        for _ in range(rng.randrange(1, 3)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(3)] = rng.choice(
                ['"', "", *"\\{}[],:.-e07 \t"]
            )
        yield "".join(chars)


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parsed_fields_match_strict_parser(spark):
    texts = [*SAMPLES, *EDGE_CASES, *generate_mutated_json()]
    parsed = evaluate_column_function(
        spark, lambda text: parse_text_fields(text, ["a", "b"]), texts
    )
    assert sum(row is not None for row in parsed) > 200
    for text, row in zip(texts, parsed):
        expected = parse_json_object(text)
        assert (row is None) == (expected is None), text
        for field in ("a", "b") if row is not None else ():
            if isinstance(expected.get(field), str | None):
                assert row[field] == expected.get(field), text


@pytest.mark.parametrize("read", [parse_integer, parse_decimal])
def test_text_fields_preserve_number_literals_and_numeric_fields_preserve_values(
    spark, read
):
    numbers = [
        "7",
        "-0",
        "7.0",
        "1.50",
        "1e2",
        "-1E-2",
        "12345678.9",
        "0.1" + "23" * 20,
        "9" * 30,
    ]
    numbers += ["1e999", "-1e999", "1e-999"]
    texts = [f'{{"a": {number}}}' for number in numbers]
    assert (
        evaluate_column_function(
            spark, lambda text: parse_text_fields(text, ["a"])["a"], texts
        )
        == numbers
    )
    values = evaluate_column_function(
        spark, lambda text: read(parse_text_fields(text, ["a"], ["a"])["a"]), texts
    )
    assert values == evaluate_column_function(spark, read, numbers)


def test_type_markers_do_not_change_json_validity(spark):
    texts = [*SAMPLES, *EDGE_CASES, *generate_mutated_json()]
    parsed = evaluate_column_function(
        spark,
        lambda text: parse_object(add_type_markers(text), "map<string,string>"),
        texts,
    )
    for text, fields in zip(texts, parsed):
        assert (fields is None) == (parse_json_object(text) is None), text


def test_removing_type_markers_restores_original_text(spark):
    long_escaped_json = json.dumps({"a": '\\"\n' * 50_000})
    texts = [
        text
        for text in [*SAMPLES, long_escaped_json, *generate_mutated_json()]
        if parse_json_object(text)
    ]
    assert (
        evaluate_column_function(
            spark, lambda text: remove_type_markers(add_type_markers(text)), texts
        )
        == texts
    )


def test_unwrapping_preserves_number_literals(spark):
    record = '{"a":[1e999,0.12345678901234567890123,[-0]],"pré":1.50,"b c":{"":2E1},"s":"[1.0]"}'
    requests = [
        ("POST", "/topics/pin", f'{{"records":[{{"value":{record}}}]}}'),
        ("PUT", "/streams/pin/record", f'{{"Data":{record}}}'),
    ]
    rows = [(request_id, None, *request) for request_id, request in enumerate(requests)]
    requests_df = spark.createDataFrame(rows, SCHEMAS["gateway_requests"])
    for unwrap in (unwrap_topic_records, unwrap_stream_records):
        assert [row.record_json for row in unwrap(requests_df).collect()] == [record]
