"""Salted join for skewed keys with many rows on both sides.

Adaptive query execution detects skew from the size of the join inputs, so it misses a key whose few
input rows fan out into most of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from postlake.sources.scratch import ScratchTables

PAIRS_PER_SALT = 128
# More salts per task would only replicate rows without improving load balance.
SALTS_PER_TASK = 16


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    *join_keys: str,
    how: str = "inner",
    steps: ScratchTables | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting skewed keys to spread their output across tasks.

    Each key's salt count is proportional to its output row count; unskewed keys get one salt. Rows
    on the key's larger side are assigned a salt by hashing their values, so they should be
    distinct. Rows on the smaller side are replicated to every salt. Both inputs are read twice, and
    the keys with more than one salt are materialized in ``steps``.
    """
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    required_salts = ceil(left_count.cast("double") * right_count / PAIRS_PER_SALT)
    # Materialize so Spark knows the table's size and broadcasts it only if it is small.
    skewed_keys_df = (steps or ScratchTables()).store(
        left_df.select(*join_keys, lit(True).alias("is_left"))
        .union(right_df.select(*join_keys, lit(False)))
        .groupBy(*join_keys)
        .agg(
            least(required_salts, lit(SALTS_PER_TASK * num_partitions)).alias("salts"),
            (left_count >= right_count).alias("deals_left"),
        )
        .filter(col("salts") > 1)
    )

    def add_salt(df: DataFrame, is_left: bool) -> DataFrame:
        num_salts = coalesce("salts", lit(1))
        hashed_salt = array(pmod(xxhash64(*df.columns), num_salts))
        all_salts = sequence(lit(0), num_salts - 1)
        row_salts = when(col("deals_left") == is_left, hashed_salt).otherwise(all_salts)
        return (
            df.join(skewed_keys_df, list(join_keys), "left").withColumn(
                "salt", explode(row_salts)
            )
            # An explicit partition count stops AQE from coalescing small shuffle partitions.
            .repartition(num_partitions, *join_keys, "salt")
        )

    salted_right_df = add_salt(right_df, False).select(
        *right_df.columns, "salt", lit(True).alias("matched")
    )
    joined_df = add_salt(left_df, True).join(salted_right_df, [*join_keys, "salt"], how)
    # Salted keys always have a match, so drop left rows replicated to a salt with no right rows.
    result_df = joined_df.filter(col("matched") | col("salts").isNull())
    return result_df.drop("salt", "salts", "deals_left", "matched")
