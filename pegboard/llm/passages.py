"""Removal of passages that repeat across documents, by hashing their lines and sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pegboard.llm.words import mix, text_pieces, word_hashes, word_spans
from pegboard.session import freeze

#: Words that a sentence must have to end a unit. A unit with fewer is short: it is only removed between longer ones.
UNIT_WORDS = 5
#: Words that the longer ones of neighbouring repeated units need together to be removed.
LEAST_WORDS = 12

_STOPS = np.zeros(256, dtype=bool)
_STOPS[[ord("."), ord("!"), ord("?")]] = True
_ODD = np.uint64(0xD1342543DE82EF95)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Units of each text: lines, cut after every sentence of UNIT_WORDS words or more."""
    for batch in batches:
        for first, _, data, offsets in text_pieces(batch.column(2)):
            folded, starts, ends, before = word_spans(data, offsets)
            if not len(starts):
                continue
            breaks = np.cumsum(data == 10)
            line_end = np.append(breaks[starts[1:]] > breaks[ends[:-1] - 1], True)
            line_end[before[1:][before[1:] > 0] - 1] = True
            stop = np.flatnonzero(line_end | _STOPS[folded[ends - 1]])
            long = np.diff(stop, prepend=-1) >= UNIT_WORDS
            last = stop[long | line_end[stop]]
            begin = np.append(0, last[:-1] + 1)
            words = last - begin + 1
            order = np.arange(len(starts)) - np.repeat(begin, words)
            spread = mix(word_hashes(folded, starts, ends) + order.astype(np.uint64) * _ODD)
            row = np.searchsorted(before, begin, side="right") - 1
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            zero = chars[offsets[row]]
            position = np.arange(len(begin)) - np.searchsorted(begin, before[row])
            columns = (position, chars[starts[begin]] - zero, chars[ends[last]] - zero, words,
                       np.add.reduceat(spread, begin).view(np.int64),
                       np.add.reduceat(mix(spread), begin).view(np.int64))
            source = pa.array(first + row)
            yield pa.record_batch(
                [batch.column(0).take(source), batch.column(1).take(source), *(pa.array(c.astype(np.int64)) for c in columns)],
                names=["doc_id", "digest", "position", "start", "stop", "words", "h", "g"])


_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.ArrayType(_SPAN))]))
def _without(text: pd.Series, units: pd.Series) -> pd.DataFrame:
    """Cut runs of neighbouring repeated units, from the first to the last that is not short, if those have LEAST_WORDS words together."""
    texts, spans = [], []
    for t, found in zip(text, units):
        cut: list[dict] = []
        if t is not None and found is not None:
            run: list[dict] = []
            for unit in [*sorted(found, key=lambda u: u["position"]), None]:
                if run and (unit is None or unit["position"] != run[-1]["position"] + 1):
                    long = [u for u in run if u["words"] >= UNIT_WORDS]
                    if sum(u["words"] for u in long) >= LEAST_WORDS:
                        cut.append({"start": long[0]["start"], "stop": long[-1]["stop"]})
                    run = []
                if unit is not None:
                    run.append(unit)
        if cut:
            edges = [0, *(x for c in cut for x in (c["start"], c["stop"])), len(t)]
            t = "".join(t[a:b] for a, b in zip(edges[::2], edges[1::2]))
        texts.append(t)
        spans.append(cut)
    return pd.DataFrame({"text": texts, "removed": spans})


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Keep the first of passages that repeat within or across documents, and cut out the others.

    ``documents`` needs ``doc_id`` and ``text``. All its columns come back, with the shortened text
    and ``removed``: the cut spans as code point offsets in the original text (an older column of
    that name is replaced).

    Texts are cut into units: lines, and sentences within lines, where short sentences go with the next one. Units equal
    but for A-Z case and white space are grouped over the whole table; the first by ``doc_id`` (null last),
    text and position stays. The others are removed where neighbouring ones have at least LEAST_WORDS
    words together, so that short phrases which many texts use are left alone. Units of fewer than UNIT_WORDS
    words don't count for that: a repeated one goes with the units around it, and any other stays and parts them.

    Null texts stay null. Rows equal in ``doc_id`` and text count as one document. A text that is
    repeated throughout becomes empty but for white space at its ends.
    """
    identity = [F.col("doc_id"), F.xxhash64("text").alias("digest")]
    kind = documents.schema["doc_id"].dataType.simpleString()
    units = documents.select(*identity, F.col("text").cast("string").alias("text")).mapInArrow(
        _units, f"doc_id {kind}, digest long, position long, start long, stop long, words long, h long, g long")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "position")
    repeated = freeze(units.groupBy("h", "g").agg(F.min(rank).alias("first"), F.max(rank).alias("last"))
                      .where("first < last").drop("last"))
    later = freeze(
        units.join(repeated, ["h", "g"]).where(rank > F.col("first"))
        .groupBy("doc_id", "digest").agg(F.collect_set(F.struct("position", "start", "stop", "words")).alias("units"))
    ).alias("u")
    rows = documents.select(F.struct(*documents.columns).alias("row"), *identity).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("u.doc_id")) & (F.col("d.digest") == F.col("u.digest"))
    done = rows.join(later, same, "left").select("row", _without(F.col("row.text").cast("string"), F.col("units")).alias("new"))
    return done.select(*[F.col("new.text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "removed"],
                       "new.removed")


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, less the passages that an earlier document or line holds."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
