"""Dense 1-based numbering of rows inside groups that may be arbitrarily large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegboard.session import freeze

_PID = "__num_pid"
_LOCAL = "__num_local"
_COUNT = "__num_count"
_OFFSET = "__num_offset"


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  name: str = "line_number", partitions: int | None = None) -> DataFrame:
    """``row_number()`` over ``keys`` ordered by ``order``, without one task per group.

    A plain window sends every row of a group to one task, so a purchase
    order holding a third of all lines would be numbered by a single core.
    Instead the rows are range-partitioned on ``keys`` + ``order`` (a hot
    group spreads over many range partitions), numbered inside each
    (partition, group) slice, and shifted by the sizes of the earlier slices
    of the same group. The slice-size table has at most one row per group
    and partition. ``order`` must make the rows of a group totally ordered
    for the numbers to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_cols = [F.col(k) for k in keys] + order_cols
    ranged = freeze(df.repartitionByRange(n, *sort_cols).withColumn(_PID, F.spark_partition_id()))
    sizes = ranged.groupBy(_PID, *keys).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(before), F.lit(0))).drop(_COUNT)
    local = ranged.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(_PID, *keys).orderBy(*order_cols)))
    keyed = [_PID, *keys]
    joined = local.join(offsets, [local[k].eqNullSafe(offsets[k]) for k in keyed], "inner")
    out = joined.select(
        *[local[c] for c in df.columns],
        (offsets[_OFFSET] + local[_LOCAL]).cast("int").alias(name),
    )
    return out
