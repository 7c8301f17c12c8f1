"""Exact order statistics without sorting an entire group in one task.

Values are counted in coarse, ordered buckets. Cumulative counts identify the bucket containing the
target rank, and only that bucket is refined further, down to individual values.

The selected buckets are broadcast, one row per group and rank, so use these operators only for
groupings of bounded cardinality, such as age groups (5), four-digit years (10,000) or tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    create_map,
    explode,
    floor,
    lit,
    log1p,
    signum,
    struct,
    when,
)

# Each log-scale bucket in weighted_quantiles has a relative width of about 0.1%.
BUCKETS_PER_LOG_UNIT = 1000


def weighted_quantiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``value_count`` (n) and the value at rank ceil(n * q) per quantile q.

    The histogram must have one row per group and value, with a ``weight`` column. Null values are
    ignored; a group containing only nulls has null quantiles.
    """
    value = col(value_col)
    log_bucket = floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    rank_values_df = get_values_at_ranks(
        histogram_df.withColumn(
            "weight", when(value.isNull(), 0).otherwise(col("weight"))
        ),
        group_cols,
        value_col,
        buckets=[log_bucket],
        places=lambda total: {
            name: _ceil_share(total, q) for name, q in quantiles.items()
        },
    )
    return rank_values_df.groupBy(*group_cols).agg(
        F.max("total").alias("value_count"),
        *(
            F.max(when(col("place_name") == name, value)).alias(name)
            for name in quantiles
        ),
    )


def get_values_at_ranks(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    buckets: Sequence[Column],
    places: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return the values at the given 1-based ascending ranks within each group.

    ``buckets`` are non-decreasing functions of the value, ordered coarse to fine, each subdividing
    the previous one. ``places`` maps a group's total weight to named target ranks. The result has
    the group columns, ``total``, ``place_name`` and the value. Ranks past the end produce no row.
    """
    weight = col("weight")
    rank = col("place")
    total = col("total")

    def sum_bucket_weights(
        df: DataFrame, bucket: Column, *extra_cols: str
    ) -> DataFrame:
        by_bucket = df.groupBy(*group_cols, *extra_cols, bucket.alias("bucket"))
        return by_bucket.agg(F.sum(weight).alias("weight"))

    def select_target_buckets(counts_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_cols, "place_name").orderBy("bucket")
        local_ranks_df = counts_df.withColumn(
            "place", rank - F.sum(weight).over(window) + weight
        )
        return local_ranks_df.filter(rank.between(1, weight) | (total == 0)).drop(
            "weight"
        )

    def filter_to_buckets(selected_df: DataFrame, bucket: Column) -> DataFrame:
        # Wrap the keys in a struct to make the join null-safe.
        join_key = struct(*group_cols, "bucket").alias("address")
        targets_df = broadcast(selected_df.select(join_key, *target_cols))
        return (
            histogram_df.withColumn("bucket", bucket)
            .select("*", join_key)
            .join(targets_df, "address")
        )

    target_cols = ("total", "place_name", "place")
    rank_map_args = [
        arg
        for name, rank_expr in places(total).items()
        for arg in (lit(name), rank_expr)
    ]
    selected_df = select_target_buckets(
        sum_bucket_weights(histogram_df, buckets[0])
        .withColumn("total", F.sum(weight).over(Window.partitionBy(*group_cols)))
        .select("*", explode(create_map(*rank_map_args)).alias("place_name", "place"))
    )
    for coarse, fine in zip(buckets, buckets[1:]):
        selected_df = select_target_buckets(
            sum_bucket_weights(
                filter_to_buckets(selected_df, coarse), fine, *target_cols
            )
        )
    # Co-locate each group's few target ranks so callers can regroup them without a shuffle.
    candidates_df = filter_to_buckets(selected_df, buckets[-1]).repartition(*group_cols)
    selected_df = select_target_buckets(
        candidates_df.withColumn("bucket", col(value_col))
    )
    return selected_df.select(*group_cols, "total", "place_name", value_col)


def _ceil_share(total: Column, fraction: Fraction) -> Column:
    """Compute ceil(total * fraction) exactly, as pair counts can exceed a double's 53 bits."""
    return ceil(
        total.cast("decimal(19,0)") * fraction.numerator / fraction.denominator
    ).cast("bigint")
