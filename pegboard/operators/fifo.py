"""First-in first-out interval arithmetic.

Both the supply-to-demand pegging and the pouring of a reported quantity over
orders need a running total per key in a (date, id) order. A plain window
partitioned by the key would sort every row of a hot key in one task, so the
running total is built in three levels instead:

1. rows are grouped into blocks (key, date, first characters of id); block
   totals come from a hash aggregate with map-side combine;
2. a window over the small block table gives each block its offset within
   the key;
3. a window partitioned by block adds the running total inside the block.

A string prefix preserves order (ids with different prefixes compare like
their prefixes), so the sum of the three levels equals the running total in
(date, id) order. Rows tying on both date and id share the later end, as a
SQL RANGE frame does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentinel that sorts before every real date, so undated rows come first.
_EARLIEST = "0001-01-01"
# Enough characters that ids with a common beginning, such as BOL-, still fall into many blocks.
_PREFIX = 6


def _block_cols(key: str, date_col: str, id_col: str):
    return [
        F.col(key).alias("__k"),
        F.coalesce(F.col(date_col), F.lit(_EARLIEST).cast("date")).alias("__d"),
        F.substring(F.col(id_col), 1, _PREFIX).alias("__p"),
    ]


def running_intervals(df: DataFrame, key: str, date_col: str, id_col: str,
                      qty_col: str, start: str = "range_start",
                      end: str = "range_end") -> DataFrame:
    """Add ``[start, end]``: the running total of ``qty_col`` per ``key``.

    Order is ``date_col`` (NULL first) then ``id_col``; ``end`` includes all
    rows tying on both, ``start = end - qty``. Rows whose quantity is NULL
    add nothing and get a NULL interval.
    """
    rows = df.select("*", *_block_cols(key, date_col, id_col))
    blocks = rows.groupBy("__k", "__d", "__p").agg(
        F.sum(qty_col).alias("__block_total")
    )
    before = Window.partitionBy("__k").orderBy("__d", "__p").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "__k", "__d", "__p",
        F.coalesce(F.sum("__block_total").over(before), F.lit(0.0)).alias("__offset"),
    )
    inside = Window.partitionBy("__k", "__d", "__p").orderBy(F.col(id_col))
    rows = rows.withColumn("__inner", F.sum(qty_col).over(inside))
    out = rows.join(offsets, ["__k", "__d", "__p"], "left")
    out = out.withColumn(
        end, F.when(F.col(qty_col).isNotNull(), F.col("__offset") + F.col("__inner"))
    ).withColumn(start, F.col(end) - F.col(qty_col))
    return out.drop("__k", "__d", "__p", "__inner", "__offset")


def key_totals(df: DataFrame, key: str, qty_col: str) -> DataFrame:
    """Row count and quantity total per key (hash aggregate, map-side combined)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(qty_col).alias("__t")
    )


def _explode_buckets(df: DataFrame, start: str, end: str, width: Column) -> DataFrame:
    lo = F.floor(F.col(start) / width)
    hi = F.floor(F.col(end) / width)
    return df.withColumn("__b", F.explode(F.sequence(lo, hi)))


def overlap_pairs(left: DataFrame, right: DataFrame, key: str,
                  l_start: str, l_end: str, r_start: str, r_end: str,
                  l_qty: str, r_qty: str) -> DataFrame:
    """All (left, right) row pairs of one key whose intervals overlap.

    Overlap means ``r_start < l_end and r_end > l_start``. Instead of a range
    join that compares every pair of a key, the quantity axis of each key is
    cut into buckets of width ``max(total) / (rows on both sides)``; each row
    is repeated once per bucket it touches (O(rows) in total), rows meet on
    (key, bucket), and each pair is kept only in the bucket holding the
    larger of the two starts, so it appears exactly once.
    """
    lt = key_totals(left, key, l_qty).select(
        F.col(key), F.col("__n").alias("__ln"), F.col("__t").alias("__lt")
    )
    rt = key_totals(right, key, r_qty).select(
        F.col(key), F.col("__n").alias("__rn"), F.col("__t").alias("__rt")
    )
    widths = lt.join(rt, key, "inner").select(
        F.col(key),
        (
            F.greatest(F.coalesce("__lt", F.lit(0.0)), F.coalesce("__rt", F.lit(0.0)))
            / (F.col("__ln") + F.col("__rn"))
        ).alias("__w0"),
    ).select(key, F.when(F.col("__w0") > 0, F.col("__w0")).otherwise(F.lit(1.0)).alias("__w"))

    lb = _explode_buckets(left.join(widths, key, "inner"), l_start, l_end, F.col("__w"))
    rb = _explode_buckets(
        right.join(widths.withColumnRenamed("__w", "__w_r"), key, "inner"),
        r_start, r_end, F.col("__w_r"),
    ).drop("__w_r")
    joined = lb.join(rb, [key, "__b"], "inner").filter(
        (F.col(r_start) < F.col(l_end))
        & (F.col(r_end) > F.col(l_start))
        & (F.col("__b") == F.floor(F.greatest(F.col(l_start), F.col(r_start)) / F.col("__w")))
    )
    return joined.drop("__b", "__w")
