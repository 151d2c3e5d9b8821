"""Registered table schemas and alignment of tables to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pegboard.functions import utc_date


def align_to_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Columns in target order; missing ones as typed NULLs; unknown ones dropped."""
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in target.fields:
        src = have.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_partitioned_by_day(df: DataFrame, path: str, ts_col: str = "updated_at",
                             date_col: str = "snapshot_date", mode: str = "overwrite",
                             max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` partitioned by the UTC date of ``ts_col`` (else of ``date_col``),
    rows clustered by the first column inside each file.

    No shuffle by date: each task writes its own rows of every date it holds,
    so one busy day never lands in a single task; file size is bounded by
    ``max_records_per_file``.
    """
    if ts_col in df.columns:
        day = utc_date(ts_col)
    elif date_col in df.columns:
        day = F.col(date_col)
    else:
        raise ValueError("no timestamp or date column to partition by")
    out = df.withColumn("part_date", day)
    (out.sortWithinPartitions("part_date", df.columns[0])
        .write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("part_date").parquet(path))
