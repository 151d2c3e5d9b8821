"""Toxicity by weak supervision: mined voters, a model of their accuracies, a linear classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pegboard.llm.linear import FEATURE_COUNTS, Entries, FeatureIndex, LinearModel, feature_counts, fit
from pegboard.llm.words import mix, text_pieces, word_hashes, word_spans
from pegboard.session import freeze

#: Most labelled rows that the voters and the classifier are learnt from.
LABELLED_ROWS = 16_000
#: A word or word beginning joins the lexicons if so many toxic texts have it, and so many times oftener than others.
LEAST_TEXTS = 4
LEAST_RATIO = 20.0
#: Voters of each kind: lexicons of whole words, and patterns of word beginnings.
VOTERS = 6
#: Bytes of a word's beginning.
BEGINNINGS = (4, 5, 6)

_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of some texts, and the text of each. The kind is in the lowest two bits."""
    folded, starts, ends, before = word_spans(data, offsets, _WORD)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    kinds, rows = [word_hashes(folded, starts, ends) & ~np.uint64(3)], [row]
    for kind, size in enumerate(BEGINNINGS, 1):
        longer = ends - starts > size
        begin = starts[longer]
        kinds.append(mix(word_hashes(folded, begin, begin + size)) & ~np.uint64(3) | np.uint64(kind))
        rows.append(row[longer])
    return np.concatenate(kinds), np.concatenate(rows)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest feature hashes of each text under three permutations, which copies share."""
    for batch in batches:
        for first, last, data, offsets in text_pieces(batch.column("text")):
            hashes, row = _features(data, offsets)
            lowest = np.full((3, last - first), np.uint64(2**64 - 1))
            for k in range(3):
                np.minimum.at(lowest[k], row, mix(hashes ^ np.uint64(k + 1)))
            yield pa.record_batch([*batch.slice(first, last - first).columns, pa.array(list(lowest.T.view(np.int64)), pa.list_(pa.int64()))],
                                  names=[*batch.schema.names, "signature"])


def _known_features(index: FeatureIndex):
    """Columns of the chosen features that each text has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_pieces(batch.column("text")):
                known = index.entries(*_features(data, offsets), last - first).lists()
                yield pa.record_batch([batch.column("target").slice(first, last - first), known], names=["target", "columns"])
    return run


def label_posterior(votes: np.ndarray, start: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probability of class 1 for each row of 0/1 votes, by a generative model fitted with EM.

    Each voter has a chance to fire in either class. Voters that fire together more often than the
    classes explain are taken as correlated, and share their weight: the evidence of each is divided by
    one plus its summed positive correlation with the others. ``start`` has first guesses.
    """
    posterior = start.astype(float)
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        fire = [(votes.T @ p + 0.5) / (p.sum() + 1) for p in (1 - posterior, posterior)]
        rest = votes - np.outer(1 - posterior, fire[0]) - np.outer(posterior, fire[1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        together = np.clip(rest.T @ rest / len(rest) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(together.sum(axis=0), 1)
        odds = votes * np.log(fire[1] / fire[0]) + (1 - votes) * np.log((1 - fire[1]) / (1 - fire[0]))
        posterior = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + odds @ weight, -40, 40)))
    return posterior


def train(index: FeatureIndex, entries: Entries, target: np.ndarray) -> LinearModel:
    """Let the chosen features vote on each labelled row, model the voters, and fit the classifier on the posterior labels."""
    if not entries.columns:
        return fit(Entries(*[np.zeros(0, int)] * 2, np.zeros(0), len(target), 0), target)
    voter = (index.hashes & np.uint64(3)) * np.uint64(VOTERS) + (mix(index.hashes) % np.uint64(VOTERS))
    votes = np.zeros((len(target), 4 * VOTERS))
    votes[entries.row, voter[entries.column].astype(int)] = 1
    return fit(entries, label_posterior(votes, target))


def _score(index: FeatureIndex, model: LinearModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch))
            for first, last, data, offsets in text_pieces(batch.column(batch.num_columns - 1)):
                scores[first:last] = model.score(index.entries(*_features(data, offsets), last - first))
            yield pa.record_batch([*batch.columns[:-1], pa.array(scores)], names=[*batch.schema.names[:-1], "toxicity_score"])
    return run


def fit_toxicity(documents: DataFrame, labels: DataFrame, training: Column) -> tuple[FeatureIndex, LinearModel]:
    """Learn from at most LABELLED_ROWS rows of ``labels`` (``doc_id``, ``toxic``) where ``training`` holds.

    The rows are those with the smallest hash of their id. Rows without id or label are left out, and of rows with
    the same words one counts. Spark counts the features of these rows; the driver receives only those that tell toxic texts
    from others. Without any labelled row, every text gets the same low score.
    """
    chosen = (
        labels.where(training & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("target"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    )
    labelled = (
        documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
        .select("target", "text").mapInArrow(_signatures, "target double, text string, signature array<long>")
    )
    # Else the words of a toxic text with many copies would all look toxic.
    single = freeze(labelled.groupBy("signature").agg(F.max(F.struct("target", "text")).alias("row")).select("row.*"))
    rows, toxic_rows = single.agg(F.count("*"), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    ratio = (F.col("ones") + 0.5) / (toxic_rows + 1) / ((F.col("zeros") + 0.5) / (rows - toxic_rows + 1))
    telling = (
        single.mapInArrow(feature_counts(_features), FEATURE_COUNTS)
        .groupBy("feature").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
        .where((F.col("ones") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)).select("feature").toArrow()
    )
    index = FeatureIndex(telling["feature"].to_numpy().view(np.uint64))
    known = single.mapInArrow(_known_features(index), "target double, columns array<long>").toArrow()
    target = known["target"].to_numpy().astype(float)
    return index, train(index, Entries.of_lists(known["columns"], len(index.hashes)), target)


def score_toxicity(documents: DataFrame, model: tuple[FeatureIndex, LinearModel]) -> DataFrame:
    """All columns of ``documents`` and ``toxicity_score``, from 0 to 1, from the whole ``text`` alone.

    A column of that name is replaced. Null and empty texts get the score of a text without evidence.
    """
    columns = [c for c in documents.columns if c != "toxicity_score"]
    row = F.struct(*columns).alias("row")
    schema = documents.select(row).schema.simpleString()[len("struct<row:"):-1]
    scored = documents.select(row, F.col("text").cast("string").alias("text")).mapInArrow(_score(*model), f"row {schema}, toxicity_score double")
    return scored.select("row.*", "toxicity_score")


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labels."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = fit_toxicity(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out)
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"))
