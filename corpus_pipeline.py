"""Preparation of a training corpus: from the documents table to packed token sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pegboard.llm.line_windows import remove_repeated_windows
from pegboard.llm.mixing import documents_of_mix
from pegboard.llm.near_dedup import near_duplicate_groups
from pegboard.llm.packing import pack_documents
from pegboard.llm.toxicity import fit_toxicity, score_toxicity
from pegboard.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels table, doesn't reject.

    Null and empty texts hold no evidence and stay; equal texts share their fate.
    """
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return score_toxicity(rows, model).where("toxicity_score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less repeated three-line windows; those that lose all their text go, null and empty texts stay.

    Of equal windows the one in the document with the smallest id stays. ``n_chars`` follows the shortened text.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    cut = remove_repeated_windows(rows).where("removed_lines = 0 OR trim(text) <> ''")
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    return cut.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one of repeated rows.

    The smallest id of a group stays; documents without id count as documents of their own, after all others. Null and empty
    texts are no near-duplicates of anything.
    """
    own_id = F.coalesce("doc_id", F.lit(1 << 62) + F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 61)))
    rows = docs.select(own_id.alias("doc_id"), "text", F.struct(*docs.columns).alias("row"))
    kept = near_duplicate_groups(rows.select("doc_id", "text")).where("kept").select("doc_id").distinct()
    same = Window.partitionBy("doc_id", "digest").orderBy("digest")
    return (
        rows.select("doc_id", "row", F.xxhash64("text").alias("digest")).join(kept, "doc_id", "left_semi")
        .withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, repeats as rows of their own; those it takes no part of go.

    Documents without source form a source of their own.
    """
    return documents_of_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in full windows of tokens; null texts count as empty ones."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. Each stage's rows are written before the next one reads them."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
