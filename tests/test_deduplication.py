"""Tests that both deduplication strategies keep the same row per key and minimize shuffling."""

import pytest
from pyspark.sql.functions import col

from postlake.plans.quality import deduplicate_records
from tests.support import (
    assert_same_rows,
    measure_io_bytes,
    measure_max_task_shuffle_rows,
    count_shuffled_rows,
)

NUM_ROWS = 20_000


def create_deliveries_df(spark, key_expr, version_expr):
    return spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        f"{key_expr} AS ind", f"sha2(string({version_expr}), 512) AS title"
    )


@pytest.mark.parametrize("number", ["id * 3", "if(id % 5 = 0, 0, id)"])
def test_full_rows_are_shuffled_once(spark, number):
    df = create_deliveries_df(spark, number, "id")
    single_shuffle_bytes = measure_io_bytes(lambda: df.repartition("title"))
    assert (
        measure_io_bytes(lambda: deduplicate_records(df)) < 1.3 * single_shuffle_bytes
    )


@pytest.mark.parametrize("version", ["id", "0"])
def test_hot_key_does_not_cause_task_skew(spark, version):
    df = create_deliveries_df(spark, "if(id % 3 = 0, 0, id)", version)
    assert measure_max_task_shuffle_rows(lambda: deduplicate_records(df)) < NUM_ROWS / 6


def test_heavily_duplicated_input_is_aggregated_before_shuffle(spark):
    df = create_deliveries_df(spark, "id % 100", "0")
    assert count_shuffled_rows(lambda: deduplicate_records(df)) < NUM_ROWS / 10


@pytest.mark.parametrize(("others", "copies"), [(0, 1), (50, 1), (500, 1), (500, 3)])
def test_selected_row_is_independent_of_other_keys(spark, others, copies):
    edge_case_rows = [
        *[(None, "no number", 1.0)] * 2,
        *[(-1, None, None)] * 3,
        (-1, "rarer", 9.0),
        (-1, "", None),
        *[(-2, "a", 2.0), (-2, "b", None), (-2, None, 3.0)],
        *[(-3, "a", None), (-3, "a", 0.0)],
    ]
    filler_rows = [(ind, "a", 1.0) for ind in range(others)]
    df = spark.createDataFrame(
        edge_case_rows + filler_rows * copies,
        "ind bigint, title string, followers double",
    )
    expected_rows = [
        (-1, None, None, 5, 3),
        (-2, "b", None, 3, 3),
        (-3, "a", 0.0, 2, 2),
    ]
    assert_same_rows(
        deduplicate_records(df),
        expected_rows + [(*row, copies, 1) for row in filler_rows],
    )
    assert not deduplicate_records(df.filter(col("ind").isNull())).collect()
