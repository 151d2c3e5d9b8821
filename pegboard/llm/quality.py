"""Text quality by co-training: a text view and a page view teach each other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pegboard.llm.linear import FEATURE_COUNTS, Entries, FeatureIndex, LinearModel, feature_counts, fit, sigmoid
from pegboard.llm.words import mix, text_pieces, word_hashes, word_spans
from pegboard.session import freeze, work_folder

#: Most labelled rows that the views are fitted on.
LABELLED_ROWS = 12_000
#: Most features of the text view: words and word endings that tell the classes apart best, and that so many labelled texts have.
TEXT_FEATURES = 4096
LEAST_TEXTS = 4
#: Rounds of exchange, and how many texts each view passes on in a round, the surest of all that have no label.
ROUNDS = 3
PASSED_ON = 1000
#: Bytes of a word's ending.
ENDING = 2
#: Columns of the page view that hold hashed language and source.
NAMES = 64

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Views:
    """Both views of some rows: text features with their rows, and a matrix of page measures."""

    hashes: np.ndarray
    row: np.ndarray
    page: np.ndarray


def _views(data: np.ndarray, offsets: np.ndarray, names: list[tuple]) -> Views:
    """The page view has length, lines, words and kinds of characters, and language and source."""
    folded, starts, ends, before = word_spans(data, offsets)
    row = np.repeat(np.arange(len(names)), np.diff(before))
    ending = np.maximum(ends - ENDING, starts)
    hashes = np.concatenate([word_hashes(folded, starts, ends), mix(word_hashes(folded, ending, ends))])
    size = np.diff(offsets)
    of = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets])
    newline = np.zeros(256, bool)
    newline[10] = True
    words, lines = np.diff(before), of(newline) + 1
    letters = of(_LETTER)
    measures = np.stack([np.log1p(size), np.log1p(words), np.log1p(lines), np.log1p(words / lines), letters / (size + 1), of(_UPPER) / (letters + 1),
                         of(_DIGIT) / (size + 1), size / (words + 1) / 10], axis=1)
    levels = np.concatenate([measures, *((measures > np.array(cut)) for cut in _CUTS)], axis=1)
    named = np.zeros((len(names), NAMES))
    for k, values in enumerate(names):
        for place, value in enumerate(values):
            named[k, crc32(f"{place}:{value}".encode()) % NAMES] = 1
    return Views(hashes, np.concatenate([row, row]), np.concatenate([levels, named], axis=1))


#: Steps at which each measure counts anew, so that the page view isn't linear in them.
_CUTS = [(5, 3, 1, 2, .6, .06, .01, .45), (6, 4, 2, 3, .7, .15, .03, .6), (7, 5, 3, 4, .78, .4, .1, .75), (8, 6, 4, 5, .83, .8, .2, .9)]
#: Columns of the page view: each measure and its steps, and the hashed names.
PAGE_COLUMNS = 8 * (1 + len(_CUTS)) + NAMES


def _text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    views = _views(data, offsets, [()] * (len(offsets) - 1))
    return views.hashes, views.row


def _known_views(index: FeatureIndex):
    """Arrow function: which chosen text features each row has, and its page measures; other columns come first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_pieces(batch.column("text")):
                piece = batch.slice(first, last - first)
                views = _views(data, offsets, list(zip(piece.column("lang").to_pylist(), piece.column("source").to_pylist())))
                known = index.entries(views.hashes, views.row, last - first).lists()
                yield pa.record_batch([piece.column("target"), known, pa.array(list(views.page.astype(np.float32)), pa.list_(pa.float32()))],
                                      names=["target", "words", "page"])
    return run


def _dense(page: np.ndarray) -> Entries:
    row, column = np.nonzero(page)
    return Entries(row, column, page[row, column], *page.shape)


def _entries(views: pa.Table | pa.RecordBatch, features: int) -> list[Entries]:
    """Both views of some rows."""
    table = views if isinstance(views, pa.Table) else pa.Table.from_batches([views])
    page = table["page"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, PAGE_COLUMNS)
    return [Entries.of_lists(table["words"], features), _dense(page.astype(float))]


def _row_scores(models: list[LinearModel], features: int):
    """Arrow function: what each view makes of a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [m.score(e) for m, e in zip(models, _entries(batch, features))]
            yield pa.record_batch([batch.column("digest"), *map(pa.array, scores)], names=["digest", "text_score", "page_score"])
    return run


@dataclass
class CoTrained:
    """Both fitted views with the slope and level that calibrate them."""

    index: FeatureIndex
    models: list[LinearModel]
    calibration: list[tuple[float, float]]

    def scores(self, views: Views) -> list[np.ndarray]:
        """Probability of good quality by text, by page, and by both together."""
        text, page = self.index.entries(views.hashes, views.row, len(views.page)), _dense(views.page)
        odds = [a * (e.times(m.weights) + m.bias) + b for e, m, (a, b) in zip((text, page), self.models, self.calibration)]
        return [sigmoid(odds[0]), sigmoid(odds[1]), sigmoid((odds[0] + odds[1]) / 2)]


def _surest(scored: DataFrame, view: str, good: int, bad: int) -> DataFrame:
    """The texts that a view is surest of, so many of each class; of equal texts one counts."""
    texts = scored.groupBy("digest").agg(F.min(view).alias("score"))
    return texts.where("score > 0.5").orderBy(F.desc("score"), "digest").limit(good).union(
        texts.where("score < 0.5").orderBy("score", "digest").limit(bad))


def co_train(base: pa.Table, others: DataFrame, features: int) -> list[LinearModel]:
    """Fit both views on labelled rows (``target``, ``words``, ``page``) and on what they learn from each other.

    In every round each view scores all the ``others``, which have no label, and passes on the PASSED_ON texts that it is
    surest of, in the proportion of the labelled classes. The other view learns from those scores as well.
    """
    target = base["target"].to_numpy().astype(float)
    known = [base, base]
    models = [fit(e, target) for e in _entries(base, features)]
    good = round(PASSED_ON * float(target.mean())) if len(target) else 0
    for _ in range(ROUNDS if len(target) else 0):
        scored = freeze(others.mapInArrow(_row_scores(models, features), "digest long, text_score double, page_score double"))
        for k, view in enumerate(("text_score", "page_score")):
            # At most PASSED_ON rows.
            chosen = F.broadcast(_surest(scored, view, good, PASSED_ON - good))
            marked = others.join(chosen, "digest").groupBy("digest").agg(
                F.first("score").alias("target"), F.first("words").alias("words"), F.first("page").alias("page")).drop("digest").toArrow()
            known[1 - k] = pa.concat_tables([known[1 - k], marked.cast(base.schema)])
        models = [fit(_entries(rows, features)[k], rows["target"].to_numpy().astype(float)) for k, rows in enumerate(known)]
    return models


def fit_quality(documents: DataFrame, labels: DataFrame, training: Column) -> CoTrained:
    """Learn from at most LABELLED_ROWS labels (``doc_id``, ``quality``) where ``training`` holds, and from all other texts.

    The labelled rows are those with the smallest hash of their id. A fifth of them stays out of the fit to calibrate the views.
    Spark counts features and scores texts; the driver holds labelled and passed-on rows with their chosen features only.
    Without any labelled row, every text gets the same score.
    """
    usable = labels.where(training & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("target"))
    chosen = F.broadcast(freeze(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)))
    texts = documents.select("doc_id", "lang", "source", F.col("text").cast("string").alias("text"))
    check = F.pmod(F.xxhash64(F.lit("check"), "doc_id"), F.lit(5)) == 0
    labelled = freeze(texts.join(chosen, "doc_id").withColumn("check", check))
    base = labelled.where("NOT check")
    rows, good = base.agg(F.count("*"), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    total = F.col("ones") + F.col("zeros")
    apart = F.log((F.col("ones") + 1) / (good + 2)) - F.log((F.col("zeros") + 1) / (rows - good + 2))
    telling = (
        base.select("target", "text").mapInArrow(feature_counts(_text_features), FEATURE_COUNTS)
        .groupBy("feature").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")).where(total >= LEAST_TEXTS)
        .orderBy(F.desc(F.abs(apart) * F.sqrt(total)), "feature").limit(TEXT_FEATURES).select("feature").toArrow()
    )
    index = FeatureIndex(telling["feature"].to_numpy().view(np.uint64))
    viewed = lambda df: df.select("target", "lang", "source", "text").mapInArrow(_known_views(index), "target double, words array<long>, page array<float>")
    folder = work_folder(documents.sparkSession, "quality")
    others = texts.join(chosen, "doc_id", "left_anti").withColumn("target", F.lit(-1.0))
    viewed(others).select(F.xxhash64("words", "page").alias("digest"), "words", "page").write.parquet(folder)
    models = co_train(viewed(base).toArrow(), documents.sparkSession.read.parquet(folder), len(index.hashes))
    held = viewed(labelled.where("check")).toArrow()
    calibration = []
    for entries, model in zip(_entries(held, len(index.hashes)), models):
        odds = entries.times(model.weights) + model.bias
        line = fit(Entries(np.arange(len(odds)), np.zeros(len(odds), int), odds, len(odds), 1), held["target"].to_numpy().astype(float))
        calibration.append((float(line.weights[0]), line.bias) if len(odds) >= 50 else (1.0, 0.0))
    return CoTrained(index, models, calibration)


def score_quality(documents: DataFrame, model: CoTrained) -> DataFrame:
    """``doc_id`` and the probability of good quality by text, by page and by both, for every row.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``. Null texts count as empty; null
    languages and sources are a value of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_pieces(batch.column(3)):
                names = list(zip(*(batch.column(k).slice(first, last - first).to_pylist() for k in (1, 2))))
                scores = model.scores(_views(data, offsets, names))
                yield pa.record_batch([batch.column(0).slice(first, last - first), *map(pa.array, scores)],
                                      names=["doc_id", "text_score", "page_score", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "lang", "source", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, text_score double, page_score double, score double")


def quality_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, learnt from four fifths of the labels; ``kept`` from a score of 0.5 on."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = fit_quality(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out)
    return score_quality(documents, model).withColumn("held_out", F.coalesce(held_out, F.lit(False))).withColumn("kept", F.col("score") >= 0.5)
