"""Keep-first deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__keep_rn"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row in ``order``.

    Written as ``row_number() = 1`` directly over the window, which Spark
    plans with a partial ``WindowGroupLimit`` before the shuffle: every map
    task forwards at most one row per key, so a hot key never piles up in one
    reducer. ``order`` should break all ties that matter.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)
