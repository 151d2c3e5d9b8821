"""Each stage of the corpus pipeline, and all of them in a row, on texts and insults made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pegboard.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity_score string, removed_lines string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ru", "te", "so"]) for _ in range(rng.randint(2, 4))) for _ in range(words))


def row(number: int | None, text: str | None, source: str | None = "s1") -> tuple:
    return number, text, "en", source, None if text is None else len(text), "clash", "clash"


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA).repartition(3)


def contents(rows) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """300 plain texts, every sixth toxic, with copies, shared lines, and rows without id, text or source."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = ["\n".join(prose(7 * i + k, 12) for k in range(5)) + ("\nyou utter blockhead" if i % 6 == 0 else "") for i in range(300)]
    shared = "\n".join(prose(9000 + k, 9) for k in range(3))
    rows = [row(i, t, f"s{i % 3}" if i % 50 else None) for i, t in enumerate(texts)]
    rows += [row(300, texts[1]), row(301, f"{shared}\n{prose(1, 50)}"), row(302, f"{prose(2, 50)}\n{shared}"), row(303, None), row(304, ""), row(None, prose(3, 40))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(0, 300, 2)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and kept.where("toxicity_score = 'clash'").count() == kept.count()
    assert {r.doc_id for r in kept.collect()} == {i for i in range(305) if i % 6 or i >= 300} | {None}


def test_repeated_lines_go(spark, folder):
    docs = frame(spark, row(1, "a\nb\nc\nd"), row(2, "x\na\nb\nc"), row(3, "a\nb\nc"), row(4, None), row(5, ""), row(None, "y"))
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert kept.columns == docs.columns and kept.where("removed_lines = 'clash'").count() == 5
    assert {(r.doc_id, r.text, r.n_chars) for r in kept.collect()} == {(1, "a\nb\nc\nd", 7), (2, "x", 1), (4, None, None), (5, "", 0), (None, "y", 1)}


def test_one_document_of_each_group_stays(spark, folder):
    first, other, third = prose(1, 60), prose(2, 60), prose(3, 60)
    docs = frame(spark, row(4, first), row(2, first + " mi"), row(7, other), row(7, other), row(None, other), row(None, third), row(None, third), row(None, prose(4, 60)), row(9, None), row(8, ""))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert contents(kept) == sorted([(2, first + " mi"), (7, other), (None, third), (None, prose(4, 60)), (9, None), (8, "")], key=str)
    assert kept.columns == docs.columns


def test_mix_takes_what_its_plan_says(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.mix_to_targets(spark, docs, folder)
    words = F.size(F.filter(F.split("text", r"\s+"), lambda w: w != ""))
    found = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(words).alias("n")).collect()}
    assert mixed.columns == docs.columns and found == {r.source: r.n for r in mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("n")).collect() if r.n}


def test_packing_leaves_no_gap(spark, folder):
    pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).orderBy("sequence_id", "offset").collect()
    at = 0
    for piece in pieces:
        assert piece.sequence_id * 4096 + piece.offset == at
        at += piece.length
    whole = {(r.doc_id, r.start == 0): r.doc_tokens for r in pieces}
    assert sum(tokens for (_, first), tokens in whole.items() if first) == at


def test_all_stages(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    found = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert found and not found & {i for i in range(0, 300, 6)} and 300 not in found
    assert [re.sub(r"\W", "", name) for name, _ in corpus_pipeline.STAGES] == ["toxicity", "linededup", "nearduplicates", "sourcemix", "packing"]
