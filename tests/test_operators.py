"""Tests comparing the skew-tolerant operators with brute-force implementations."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from postlake.entities import ENTITIES
from postlake.operators.combining import join_lookup
from postlake.operators.components import connected_components
from postlake.operators.pairing import count_pairs
from postlake.operators.quantiles import weighted_quantiles
from postlake.operators.sequences import assign_range_blocks, with_lag_lead
from postlake.plans import deliveries, queries
from tests.support import assert_same_rows, get_physical_plan, settings, read_table_rows


def test_count_pairs_avoids_join_explosion_on_duplicate_keys(spark):
    posts = spark.range(1_000_000).select(
        lit(7).alias("ind"), lit("art").alias("category")
    )
    locations = posts.select("ind", lit(None).cast("string").alias("country"))
    pairs = count_pairs(locations, ["country"], posts, ["category"])
    assert_same_rows(pairs, [(None, "art", 10**12)])


def test_weighted_quantiles_match_quantiles_of_expanded_values(spark):
    rng = Random(3)
    histogram = Counter({("only nulls", None): 4})
    for _ in range(3000):
        value = rng.choice(
            [None, 0.0, -3.0, 1e300, rng.random(), 1e6 + rng.randrange(900)]
        )
        histogram[rng.choice(["a", "b", None]), value] += rng.randrange(1, 5)
    quantiles = {"low": Fraction(1, 100), "middle": Fraction(1, 2), "top": Fraction(1)}

    expected = []
    for group in {group for group, _ in histogram}:
        values = sorted(
            v for g, v in histogram.elements() if g == group and v is not None
        )
        ranks = [math.ceil(len(values) * quantile) for quantile in quantiles.values()]
        expected.append(
            (group, len(values), *(values[r - 1] if r else None for r in ranks))
        )
    df = spark.createDataFrame(
        [(*key, weight) for key, weight in histogram.items()],
        "g string, v double, weight bigint",
    )
    assert_same_rows(weighted_quantiles(df, ["g"], "v", quantiles), expected)


def test_median_is_exact_for_weights_beyond_double_precision(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 2**60), ("a", 2.0, 2**60 + 1)], "g string, v double, weight bigint"
    )
    median = weighted_quantiles(df, ["g"], "v", {"median": Fraction(1, 2)})
    assert_same_rows(median, [("a", 2**61 + 1, 2.0)])


@pytest.mark.parametrize("row_offset", [0, 1, 59, 60, 61, -1])
def test_offset_lookup_handles_full_64_bit_key_range(spark, awkward_dir, row_offset):
    expected = {}
    for entity in ENTITIES:
        keys = sorted(
            row[entity.key] for row in read_table_rows(awkward_dir, entity.source_table)
        )
        if 0 <= row_offset < len(keys):
            expected[entity.source_table] = keys[row_offset]
    assert_same_rows(
        queries.source_row_at_offset(spark, awkward_dir, row_offset),
        [
            (name, row_offset, key, key == expected.get("source_posts"))
            for name, key in expected.items()
        ],
    )


@pytest.mark.parametrize("blocks", [1, 16, 400])
def test_lag_lead_is_independent_of_block_count(spark, blocks):
    rng = Random(4)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"key {step % 40}"]),
            step // 3,
            step,
            rng.choice([None, step]),
        )
        for step in range(400)
    ]
    by_key = defaultdict(list)
    for key, _, step, value in rows:
        by_key[key].append((step, value))
    expected = [
        (step, values[i], values[i + 2], i + 1)
        for ordered in by_key.values()
        for values in [[None, *(value for _, value in ordered), None]]
        for i, (step, _) in enumerate(ordered)
    ]

    df = spark.createDataFrame(rows, "key string, time int, step int, value int")
    blocked_df = assign_range_blocks(df, ["key"], ["time", "step"], blocks)
    result = with_lag_lead(blocked_df, ["key"], ["time", "step"], col("value"))
    assert_same_rows(result.select("step", "previous", "next", "position"), expected)


def test_connected_components_handles_long_chains_and_stars_across_partitions(spark):
    rng = Random(5)
    nodes = rng.sample(range(-(2**61), 2**61), 6000)
    chain = nodes[:3000]
    star = nodes[3000:5000]
    rest = nodes[5000:]
    expected = [
        chain,
        star,
        *(rest[start : start + 2] for start in range(0, len(rest), 2)),
        [1],
    ]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(rest[::2], rest[1::2]), *zip(rest[1::2], rest[::2]), (1, 1)]
    rng.shuffle(edges)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        graph = spark.createDataFrame(edges, "a bigint, b bigint")
        labelled = connected_components(graph).collect()
    actual = defaultdict(list)
    for node, component in labelled:
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_join_lookup_triggers_aqe_skew_join_unlike_plain_join(spark):
    df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    totals = df.groupBy("key").agg(F.sum("id").alias("total"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        plain_join = df.join(totals, "key")
        lookup_join = join_lookup(df, totals, "key")
        assert_same_rows(lookup_join, plain_join)
    assert "skew=true" in get_physical_plan(lookup_join)
    assert "skew=true" not in get_physical_plan(plain_join)


def test_duplicate_field_type_is_inferred_from_last_value(spark):
    lines = spark.createDataFrame(
        [("pin", '{"a": "x", "b": null, "a": 1}')], ["topic", "line"]
    )
    assert_same_rows(
        deliveries.infer_fields(lines),
        [("pin", "a", "bigint", 1, 0), ("pin", "b", "string", 1, 1)],
    )
