"""Test the value parsers and cleaning rules on synthetic input."""

from datetime import datetime, timedelta

import pytest

from postlake.entities import POSTS
from postlake.functions.posts import PLACEHOLDERS, age_group, split_tags
from postlake.functions.values import (
    exact_scaled_count,
    parse_decimal,
    parse_integer,
    parse_scaled_count,
    parse_wire_time,
    time_bucket,
)
from postlake.operators.cleaning import clean_locations, clean_posts, clean_users
from tests.support import evaluate_column_function, settings


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def reads(spark, request):
    """Return a helper asserting that valid inputs parse as expected and invalid ones yield null."""

    def assert_parses(parser, expected_by_input, invalid_inputs=()):
        cases = {**expected_by_input, **dict.fromkeys([*invalid_inputs, "", None])}
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            assert (
                dict(zip(cases, evaluate_column_function(spark, parser, cases)))
                == cases
            )

    return assert_parses


def test_parses_follower_counts(reads):
    reads(
        parse_scaled_count,
        {
            "450": 450,
            "12k": 12_000,
            "3M": 3e6,
            "1.5k": 1500,
            "1.1k": 1100,
            "3000000000": 3e9,
        },
        [
            "12K",
            "1,200",
            "-1",
            "k",
            " 5k",
            "5k\n",
            "1.k",
            ".5k",
            "1e3",
            "٣",
            "User Info Error",
        ],
    )


def test_exact_follower_counts_are_equal_only_for_equal_numbers(spark):
    equivalent = ["2k", "2.0k", "2000", "02000.00", "0.002M"]
    distinct = [
        "20k",
        "200",
        "2000.000000000000000001",
        "2.0000000000000000001k",
        "0",
        "0.2",
    ]
    assert (
        len(set(evaluate_column_function(spark, exact_scaled_count, equivalent))) == 1
    )
    assert len(
        set(evaluate_column_function(spark, exact_scaled_count, equivalent + distinct))
    ) == 1 + len(distinct)


def test_parses_integers(reads):
    reads(
        lambda col: parse_integer(col, "int"),
        {"31": 31, " 31 ": 31, "+4": 4, "-1": -1, "007": 7, "2147483647": 2**31 - 1},
        ["2147483648", "31.0", "31 years", "\t31", "3 1", "31\n", "n/a"],
    )


def test_parses_decimals(reads):
    reads(
        parse_decimal,
        {"-44.87": -44.87, " 2 ": 2, "+.5": 0.5, "3.": 3, "1E2": 100, "999": 999},
        ["NaN", "Infinity", "1e999", "1,5", "1d", "0x10", ".", "n/a"],
    )


def test_timestamp_parsing_ignores_session_time_zone(reads):
    reads(
        parse_wire_time,
        {
            "03/26/2023, 02:30:00": datetime(2023, 3, 26, 2, 30),
            "02/29/2020, 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
            "10/10/1582, 00:00:00": datetime(1582, 10, 10),
        },
        [
            "02/29/2021, 00:00:00",
            "13/45/2023, 00:00:00",
            "01/01/2020, 24:00:00",
            "01/01/2020, 23:59:60",
            "01/01/0000, 00:00:00",
            "3/6/2023, 10:00:00",
            "2023-01-02T03:04:05",
            "2023",
        ],
    )


def test_time_buckets_have_equal_width_across_unix_epoch(reads):
    reads(
        lambda col: time_bucket(col.try_cast("timestamp_ntz"), timedelta(minutes=20)),
        {
            "1970-01-01 00:19:59.999999": 0,
            "1970-01-01 00:20:00": 1,
            "1969-12-31 23:59:59.5": -1,
        },
    )


def test_age_group_bounds(reads):
    ages_by_label = {
        "18-24": "-1 17 24",
        "25-35": "25 35",
        "36-50": "36 50",
        "50+": "51 999",
    }
    reads(
        lambda col: age_group(parse_integer(col, "int")),
        {age: label for label, ages in ages_by_label.items() for age in ages.split()},
    )


def test_splits_and_deduplicates_tags(reads):
    reads(
        split_tags,
        {" a , b b,,a, ,A,\tc ": ["a", "b b", "A", "\tc"], " , ": []},
        [PLACEHOLDERS["tag_list"]],
    )


def test_clean_posts_nulls_placeholders_only_on_exact_match(spark):
    blank_row = dict.fromkeys(POSTS.raw_fields, "")
    placeholder_row = (
        blank_row | PLACEHOLDERS | {"index": "8", "poster_name": "User Info Error"}
    )
    near_match_row = blank_row | {
        "title": "no title data available",
        "save_location": "Local save in /x",
    }
    schema = ", ".join(f"{field} string" for field in POSTS.raw_fields)
    rows = clean_posts(
        spark.createDataFrame([placeholder_row, near_match_row], schema)
    ).collect()
    assert [
        {k: v for k, v in row.asDict().items() if v is not None} for row in rows
    ] == [
        {"ind": 8, "poster_name": "User Info Error"},
        {"title": "no title data available", "save_location": "/x"},
    ]


def test_coordinates_array_is_never_null(spark):
    raw_df = spark.createDataFrame(
        [(1, None, "1.5", "n/a", ""), (None,) * 5],
        "ind bigint, timestamp string, latitude string, longitude string, country string",
    )
    cleaned_df = clean_locations(raw_df)
    assert cleaned_df.columns == ["ind", "country", "coordinates", "timestamp"]
    assert [row.coordinates for row in cleaned_df.collect()] == [
        [1.5, None],
        [None, None],
    ]


def test_user_name_skips_null_and_empty_parts(spark):
    raw_df = spark.createDataFrame(
        [
            (1, *names, None, None)
            for names in [("A ", "B"), ("A", ""), (None, "B"), ("", None)]
        ],
        "ind bigint, first_name string, last_name string, age string, date_joined string",
    )
    assert [row.user_name for row in clean_users(raw_df).collect()] == [
        "A  B",
        "A",
        "B",
        "",
    ]
