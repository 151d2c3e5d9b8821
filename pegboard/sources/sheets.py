"""Spreadsheets as people keep them: wide grids, headers in cells, renamed columns, merged cells.

A wide sheet isn't a table with one column per customer order or document: Spark would plan and compile every
column. It is read as cells instead, one row (``sheet_row``, ``position``, ``cell``) for each filled cell, so a
sheet may have any number of rows and columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegboard.functions import strip_whitespace
from pegboard.session import freeze

# Row labels that mark totals and captions rather than materials (case-insensitive).
LABEL_WORDS = ("total", "sum", "qty", "gap", "finished", "order")
MAX_CODE_LENGTH = 20
NUMERIC_HEADER = r"^[-+]?\d+(\.\d+)?$"


def sheet_cells(rows: DataFrame) -> DataFrame:
    """Filled cells of rows given as ``sheet_row`` and an array ``cells``; positions count from 0."""
    return rows.select("sheet_row", F.posexplode("cells").alias("position", "cell")).where(strip_whitespace("cell") != "")


def unpivot_grid(cells: DataFrame, header_row: int = 0) -> DataFrame:
    """(``bom_update``, ``vpo``, ``qty``) for each quantity above 0 in a grid of materials by customer orders.

    ``header_row`` names the customer orders and position 0 the materials. Columns whose header is a number (dates,
    serials) are skipped, and so are rows whose first cell is a caption: it starts with '#', is longer than
    20 characters, or mentions total, sum, qty, gap, finished or order.
    """
    text = strip_whitespace("cell")
    headers = cells.where((F.col("sheet_row") == header_row) & (F.col("position") > 0) & ~text.rlike(NUMERIC_HEADER)).select(
        "position", text.alias("vpo"))
    caption = text.startswith("#") | (F.length(text) > MAX_CODE_LENGTH) | text.rlike(f"(?i){'|'.join(LABEL_WORDS)}")
    materials = cells.where((F.col("position") == 0) & (F.col("sheet_row") > header_row) & ~caption).select(
        "sheet_row", text.alias("bom_update"))
    quantities = cells.where((F.col("sheet_row") > header_row) & (F.col("position") > 0)).select(
        "sheet_row", "position", text.try_cast("double").alias("qty")).where("qty > 0 AND NOT isnan(qty)")
    return quantities.join(headers, "position").join(materials, "sheet_row").select("bom_update", "vpo", "qty")


def header_pairs(cells: DataFrame, key_row: int, value_row: int, key: Column, value: Column) -> DataFrame:
    """Map the keys in one row of a wide sheet to the values below or above them in another.

    ``key`` and ``value`` turn a ``cell`` into what is compared and returned. Columns where either is NULL, such as
    text in a row of dates, don't count. Of columns with equal keys the last one wins. Returns ``key`` and ``value``.
    """
    keys = cells.where(F.col("sheet_row") == key_row).select("position", key.alias("key")).where("key IS NOT NULL")
    values = cells.where(F.col("sheet_row") == value_row).select("position", value.alias("value")).where("value IS NOT NULL")
    return keys.join(values, "position").groupBy("key").agg(F.max_by("value", "position").alias("value"))


class UnreadableSheets(ValueError):
    """No sheet has headers for all columns that are needed."""


def first_readable(sources: Sequence[tuple[DataFrame, Mapping[str, str]]], required: Sequence[str]) -> DataFrame:
    """The first sheet that has all ``required`` columns, under the names that its own layout gives them.

    A layout maps the column names of the result to the sheet's headers; outer spaces and case of headers don't matter.
    Columns that aren't required are NULL where the sheet lacks them. Only headers are looked at to choose.
    """
    problems = []
    for number, (sheet, layout) in enumerate(sources):
        headers = {c.strip().lower(): c for c in reversed(sheet.columns)}
        found = {name: headers.get(header.strip().lower()) for name, header in layout.items()}
        missing = [name for name in required if found.get(name) is None]
        if not missing:
            return sheet.select(*[(F.col(f"`{c.replace('`', '``')}`") if c is not None else F.lit(None).cast("string")).alias(name)
                                  for name, c in found.items()])
        problems.append(f"sheet {number + 1} lacks {', '.join(missing)}")
    raise UnreadableSheets("; ".join(problems) or "no sheet given")


def fill_down(rows: DataFrame, order: str, column: str, name: str) -> DataFrame:
    """Add ``name``: the last value of ``column`` that isn't NULL, up to and including each row, in the sequence of ``order``.

    It equals one window over all rows, without sorting them in one task: rows are dealt out by ranges of ``order``, filled
    within each range, and the last value of the ranges before fills the start of each. ``order`` must be unique.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = freeze(rows.repartitionByRange(ranges, order).withColumn("__range", F.spark_partition_id()))
    # One row per range.
    lasts = dealt.groupBy("__range").agg(F.max_by(column, F.when(F.col(column).isNotNull(), F.col(order))).alias("__last"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("__range", F.last("__last", ignorenulls=True).over(before).alias("__carried"))
    within = Window.partitionBy("__range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        dealt.withColumn("__own", F.last(column, ignorenulls=True).over(within)).join(F.broadcast(carried), "__range")
        .withColumn(name, F.coalesce("__own", "__carried")).drop("__range", "__own", "__carried")
    )


def read_merged_cells(sheet: DataFrame, merged: str) -> DataFrame:
    """Give every row the value of its block, where only a block's first row names it, as merged cells are exported.

    ``sheet`` has a consecutive ``sheet_row``. ``merged`` is filled; ``block_row`` numbers each block's rows from 1. Both are
    NULL for rows above the first block.
    """
    start = F.when(strip_whitespace(merged) != "", F.struct(F.col(merged).alias("value"), F.col("sheet_row").alias("row")))
    filled = fill_down(sheet.withColumn("__start", start), "sheet_row", "__start", "__block")
    return filled.withColumns({merged: F.col("__block.value"), "block_row": F.col("sheet_row") - F.col("__block.row") + 1}).drop("__start", "__block")
