"""Several tables that change together.

A run that writes a shortage draft, a ledger and statistics must not leave half of them behind.
Each run therefore writes its tables to new folders first and then adds one small file to a log of
releases. Readers follow the newest release in the log, so they see all of a run's tables or none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "release long, table string, part string, path string"


class Releases:
    """Tables under one ``root`` folder that all executors share. One writer at a time.

    A table has one or more named parts, each written by one run: a ledger has one part for each
    run date, so that adding or replacing a day leaves the other days' files alone.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> tuple[int, dict[tuple[str, str], str]]:
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.root}/releases")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        newest = log.agg(F.max("release").alias("newest"))
        # One row for each part of each table.
        rows = log.join(F.broadcast(newest), F.col("release") == F.col("newest"), "left_semi").collect()
        return max((r.release for r in rows), default=0), {(r.table, r.part): r.path for r in rows}

    def read(self, table: str) -> DataFrame | None:
        """The table as of the newest release, or None if no release has it."""
        paths = [path for (name, _), path in self._log()[1].items() if name == table]
        return self.spark.read.parquet(*paths) if paths else None

    def publish(self, tables: Mapping[str, DataFrame], parts: Mapping[tuple[str, str], DataFrame] | None = None,
                keep: Callable[[str, str], bool] = lambda table, part: True) -> None:
        """Release new contents of whole ``tables`` and of single ``parts``, keyed by (table, part).

        Everything else stays as it was, except parts for which ``keep(table, part)`` is false: the new
        release no longer lists them. If any write fails, the release before stays in force.
        """
        release, listed = self._log()
        listed = {key: path for key, path in listed.items() if key[0] not in tables and keep(*key)}
        new = {(name, ""): df for name, df in tables.items()} | dict(parts or {})
        folder = f"{self.root}/data/{release + 1}-{uuid.uuid4().hex}"
        for number, (key, df) in enumerate(new.items()):
            listed[key] = f"{folder}/{number}"
            df.write.parquet(listed[key])
        rows = [(release + 1, table, part, path) for (table, part), path in listed.items()]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/releases")
