import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postlake.llm.arrays import mix64, unpack_sorted
from postlake.llm.frequencies import ButterflyTopology, FeatureTotals, count_features
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("blocks", "partners", "levels"),
    [
        (1, 1, 1),
        (130, 130, 1),
        (8_192, 8_192, 1),
        (8_193, 91, 2),
        (25_000_000, 5_000, 2),
    ],
)
def test_levels_grow_logarithmically_with_block_count(blocks, partners, levels):
    assert ButterflyTopology.joining(blocks, 8_192) == ButterflyTopology(
        partners, levels
    )


def test_rejects_single_partner():
    with pytest.raises(ValueError, match="two partners"):
        ButterflyTopology.joining(5, 1)


def test_fan_in_for_shared_features_is_bounded_by_partner_count():
    butterfly = ButterflyTopology(partners=5, levels=3)
    features = mix64(np.arange(2_000, dtype=np.uint64))
    features_by_block = dict.fromkeys(range(butterfly.blocks), np.sort(features))
    for level in (1, 2, 3):
        messages = [
            row
            for sender, block_features in features_by_block.items()
            for row in butterfly.lists(
                sender, level, block_features, np.ones(len(block_features))
            )
        ]
        assert max(Counter(receiver for receiver, *_ in messages).values()) == 5
        features_by_block = {
            receiver: unpack_sorted(packed) for receiver, _, packed, _ in messages
        }
    assert sorted(np.concatenate(list(features_by_block.values()))) == sorted(features)


@pytest.mark.parametrize(
    "butterfly",
    [ButterflyTopology(16, 1), ButterflyTopology(4, 2), ButterflyTopology(2, 4)],
)
def test_blocks_receive_global_counts_without_redundant_shuffles(spark, butterfly):
    def extract_features(block):
        return mix64(block["value"].drop_null().to_numpy().astype(np.uint64))

    def look_up_totals(block, block_counts):
        totals = (
            FeatureTotals(block_counts).of(extract_features(block)).astype(np.int64)
        )
        return pa.table({"value": block["value"].drop_null(), "total": totals})

    rng = random.Random(0)
    values = [*[7] * 1_000, *rng.choices(range(3_000), k=2_000)]
    # Block 13 has no rows, block 14 has no features, and block 15 shares no features with others.
    rows = [*((rng.randrange(13), value) for value in values), (14, None), (15, 9_999)]
    by_block = spark.createDataFrame(rows, "block int, value bigint").groupBy("block")
    feature_counts = count_features(by_block, extract_features, butterfly)
    result_df = by_block.cogroup(feature_counts).applyInArrow(
        look_up_totals, "value bigint, total bigint"
    )

    totals = Counter([*values, 9_999])
    expected = [(value, totals[value]) for value in totals.elements()]
    assert_same_rows(list(map(tuple, result_df.collect())), expected)
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("+- Exchange") == 1 + 2 * butterfly.levels
