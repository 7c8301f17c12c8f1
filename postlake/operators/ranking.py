"""Top-N selection and deduplication per group.

Rank filters let Spark limit each group within every task before the shuffle, and partial
aggregation has the same effect, so a large group sends its reducer only a few candidates per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    max_by,
    min_by,
    rank,
    row_number,
    struct,
    when,
)


def filter_max_per_group(
    df: DataFrame, group_cols: Sequence[str], metric_col: str
) -> DataFrame:
    """Keep the rows with each group's highest metric, including ties. Null keys form a group."""
    window = Window.partitionBy(*group_cols).orderBy(desc(metric_col))
    return df.withColumn("rank", rank().over(window)).filter("rank = 1").drop("rank")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    places: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``places`` rows per group by ``order_by``, numbered from 1 in ``rank_col``."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= places
    )


def most_frequent_label(label_col: str, count_col: str) -> Column:
    """Aggregate to the non-null label with the highest count, breaking ties by smallest label."""
    sort_key = struct((-col(count_col)).alias("rarity"), col(label_col).alias("label"))
    return F.min(when(col(label_col).isNotNull(), sort_key))["label"]


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row according to ``order_by``."""
    return _deduplicate_by_key(min_by, df, key, order_by, {})


def last_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], **agg_exprs: Column
) -> DataFrame:
    """Keep the entire last row per key by ``order_by``. ``agg_exprs`` override named columns."""
    return _deduplicate_by_key(max_by, df, key, order_by, agg_exprs)


def _deduplicate_by_key(
    select_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    agg_exprs: Mapping[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name != key and name not in agg_exprs]
    selected_row = select_fn(struct(*value_cols), struct(*order_by)).alias("chosen")
    deduped_df = df.groupBy(key).agg(
        selected_row, *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return deduped_df.select(key, "chosen.*", *agg_exprs).select(*df.columns)
