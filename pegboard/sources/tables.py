"""Access to the planning tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "materials",
    "suppliers",
    "supplier_quotes",
    "prod_orders",
    "order_boms",
    "line_uploads",
    "status_logs",
    "external_status",
    "stock_counts",
    "po_lines",
    "supplier_feedback",
    "issuance",
    "order_uploads",
    "requisitions",
    "purchase_decisions",
    "po_intake",
)


class Tables:
    """Lazy handles on the planning tables.

    Tables come from one folder holding ``<name>.parquet`` per table, or from
    DataFrames given by name (``frames``), which take precedence. Each
    attribute is a fresh scan; Catalyst prunes columns and pushes filters into
    it, so callers never select columns up front.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base.rstrip("/") if base else None
        self.frames = dict(frames or {})

    def read(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.base is None:
            raise KeyError(f"table {name} is not available")
        return self.spark.read.parquet(f"{self.base}/{name}.parquet")

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by the given DataFrames."""
        merged = dict(self.frames)
        merged.update(frames)
        return Tables(self.spark, self.base, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
