"""Removal of repeated windows of three consecutive lines, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegboard.session import freeze


def remove_repeated_windows(documents: DataFrame, width: int = 3) -> DataFrame:
    """Delete every later occurrence of ``width`` consecutive lines that the table already holds.

    ``documents`` needs ``doc_id`` and ``text``. All its columns come back, with the shortened
    text and ``removed_lines`` (replaced if it is there already). Overlapping windows of lines are hashed;
    of equal windows the first by ``doc_id`` (null last), text and line number stays. The lines
    that the others cover are merged and cut out, so a run of one repeated line shrinks to that line.

    Null texts stay null. Texts of fewer lines and windows of empty lines are left alone. Rows equal
    in ``doc_id`` and text count as one document. A text that loses all lines becomes empty.
    """
    text = F.col("text").cast("string")
    identity = [F.col("doc_id"), F.xxhash64(text).alias("digest")]
    line = lambda i, k: F.get("lines", i + k)
    window = lambda i: F.struct(
        i.alias("at"),
        F.xxhash64(*[line(i, k) for k in range(width)]).alias("h"),
        F.hash(*[line(i, k) for k in reversed(range(width))]).alias("g"),
        (F.greatest(*[F.length(line(i, k)) for k in range(width)]) > 0).alias("filled"),
    )
    windows = freeze(
        documents.select(*identity, F.split(text, "\n", -1).alias("lines"))
        .where(F.size("lines") >= width)
        .select("doc_id", "digest", F.explode(F.transform(F.sequence(F.lit(0), F.size("lines") - width), window)).alias("w"))
        .where("w.filled").select("doc_id", "digest", "w.at", "w.h", "w.g")
    )
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "at")
    repeated = freeze(windows.groupBy("h", "g").agg(F.min(rank).alias("first"), F.max(rank).alias("last"))
                      .where("first < last").drop("last"))
    covered = freeze(
        windows.join(repeated, ["h", "g"]).where(rank > F.col("first"))
        .groupBy("doc_id", "digest").agg(F.array_sort(F.collect_set("at")).alias("starts"))
    )
    rows = documents.select(F.struct(*documents.columns).alias("row"), *identity).alias("d")
    cut = covered.alias("c")
    joined = rows.join(cut, F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.digest") == F.col("c.digest")), "left")

    lines = F.split(F.col("row.text").cast("string"), "\n", -1)
    gaps = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.transform("starts", lambda s: s + width)).alias("a"),
        F.concat("starts", F.array(F.size("lines"))).alias("b"),
    )
    kept = F.flatten(F.transform(F.filter("gaps", lambda g: g["b"] > g["a"]),
                                 lambda g: F.slice("lines", g["a"] + 1, g["b"] - g["a"])))
    done = (
        joined.select("row", "starts", F.when(F.col("starts").isNotNull(), lines).alias("lines"))
        .withColumn("gaps", F.when(F.col("starts").isNotNull(), gaps)).withColumn("kept", kept)
    )
    columns = [F.when(F.col("starts").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n")).alias(c)
               if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "removed_lines"]
    removed = F.when(F.col("starts").isNull(), 0).otherwise(F.size("lines") - F.size("kept"))
    return done.select(*columns, removed.cast("int").alias("removed_lines"))


def documents_without_repeated_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, less the three-line windows that an earlier document or line holds."""
    return remove_repeated_windows(spark.read.parquet(f"{sf_dir}/documents.parquet"))
