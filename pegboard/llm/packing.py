"""Packing of tokenized documents into fixed windows: concatenate and cut."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegboard.llm.words import text_pieces, word_hashes, word_spans
from pegboard.session import freeze

#: Tokens of one window.
WINDOW = 4096
#: Words whose ids a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 2_000_000
#: New words tokenized in one call, with commas between them.
WORDS_IN_LINE = 64

_known: dict[str, "WordIds"] = {}


class WordIds:
    """Token ids of texts, word by word.

    The tokenizer drops white space and joins nothing across it, so a text's ids are those of its
    words in turn, and words that were seen before, known by a 64-bit hash, need no second look.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.comma = self.tokenizer.encode(",", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.parts: list[np.ndarray] = []
        self.pool = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)

    def learn(self, words: list[bytes]) -> None:
        """Add the ids of new words.

        Words without a comma go through the tokenizer many at a time, as a line with commas between them;
        the ids between two commas are those of one word.
        """
        apart = np.array([b"," in w or len(self.comma) != 1 for w in words])
        joined = [w for w, alone in zip(words, apart) if not alone]
        lines = [b" , ".join(joined[k:k + WORDS_IN_LINE] + [b""]).decode() for k in range(0, len(joined), WORDS_IN_LINE)]
        single = [w.decode() for w, alone in zip(words, apart) if alone]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(lines + single, add_special_tokens=False)]
        ids = np.fromiter((i for x in found[:len(lines)] for i in x), np.uint32)
        ends = np.flatnonzero(ids == np.array(self.comma[:1], dtype=np.uint32))
        sizes = np.zeros(len(words), dtype=np.int64)
        sizes[~apart] = np.diff(ends, prepend=-1) - 1
        sizes[apart] = [len(x) for x in found[len(lines):]]
        starts = np.zeros(len(words), dtype=np.int64)
        starts[~apart] = len(self.pool) + ends - sizes[~apart]
        starts[apart] = len(self.pool) + len(ids) + np.cumsum(sizes[apart]) - sizes[apart]
        self.starts = np.concatenate([self.starts, starts])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pool = np.concatenate([self.pool, ids, np.fromiter((i for x in found[len(lines):] for i in x), np.uint32)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of some texts in one row, and the number of ids before each text."""
        if len(self.place) > REMEMBERED_WORDS:
            self.forget()
        data, starts, ends = _plain_words(data, offsets)
        before = np.searchsorted(starts, offsets)
        inverse, hashes = pd.factorize(word_hashes(data, starts, ends))
        keys = hashes.tolist()
        places = list(map(self.place.get, keys))
        new = [k for k, place in enumerate(places) if place is None]
        if new:
            first = np.zeros(len(keys), dtype=np.int64)
            first[inverse[::-1]] = np.arange(len(inverse))[::-1]
            for place, k in enumerate(new, len(self.place)):
                self.place[keys[k]] = places[k] = place
            self.learn([data[starts[first[k]]:ends[first[k]]].tobytes() for k in new])
        at = np.array(places, dtype=np.int64)[inverse]
        sizes = self.sizes[at]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return self.pool[np.repeat(self.starts[at] - upto[:-1], sizes) + np.arange(upto[-1])], upto[before]


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts and ends of words, in fewer forms but with the same ids.

    The tokenizer lower-cases, so A-Z are lower-cased here, unless a word may hold one of its special tokens or
    an accent of its own (U+0300 to U+036F), which may join with a small letter only. A full stop or comma
    after a letter at a word's end is a token of its own, and so a word here.
    """
    folded, starts, ends, _ = word_spans(data, offsets)
    other = (data == ord("<")) | (data == 0xCC) | (data == 0xCD)
    if other.any():
        upto = np.concatenate([[0], np.cumsum(other)])
        edge = np.zeros(len(data) + 1, dtype=np.int8)
        kept = upto[starts] < upto[ends]
        edge[starts[kept]] += 1
        edge[ends[kept]] -= 1
        data = np.where(np.cumsum(edge[:-1], dtype=np.int8) > 0, data, folded)
    else:
        data = folded
    before_last = folded[np.maximum(ends - 2, 0)]
    last = data[ends - 1] if len(ends) else data[:0]
    cut = ends[((last == ord(".")) | (last == ord(","))) & (ends - starts > 1) & (before_last >= 97) & (before_last <= 122)] - 1
    return data, np.sort(np.concatenate([starts, cut]), kind="stable"), np.sort(np.concatenate([ends, cut]), kind="stable")


def _tokenize(definition: str, end: int):
    """Ids of every document, with the partition it lies in and the tokens before it there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _known:
            _known.clear()
            _known[definition] = WordIds(definition)
        encoder, part, before = _known[definition], TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, data, offsets in text_pieces(batch.column(1)):
                ids, at = encoder.encode(data, offsets)
                texts = [np.append(ids[a:b], np.uint32(end)) for a, b in zip(at[:-1], at[1:])]
                sizes = np.diff(at) + 1
                ends = before + np.cumsum(sizes)
                yield pa.record_batch([
                    batch.column(0).slice(first, last - first), pa.array(np.full(len(texts), part), pa.int32()),
                    pa.array(ends - sizes), pa.array(sizes),
                    pa.array([x.astype("<u2" if x.max() < 65536 else "<u4").tobytes() for x in texts], pa.binary()),
                ], names=["doc_id", "part", "before", "doc_tokens", "ids"])
                before = int(ends[-1])
    return run


def _cut(bases: dict[int, int], window: int):
    """Cut every document where a window ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, part, before, tokens, ids in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(ids, "<u2" if len(ids) == 2 * tokens else "<u4").astype("<u4")
                first = bases[part] + before
                start = 0
                while start < tokens:
                    sequence, offset = divmod(first + start, window)
                    length = min(window - offset, tokens - start)
                    rows.append((doc, start, length, zlib.crc32(ids[start:start + length].tobytes()), tokens, sequence, offset))
                    start += length
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 7,
                                  names=PIECE_COLUMNS)
    return run


PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(documents: DataFrame, tokenizer_file: str, end: int = 2, window: int = WINDOW) -> DataFrame:
    """Lay all documents (``doc_id``, ``text``) end to end and cut the row of tokens every ``window`` tokens.

    The first pass tokenizes each text, adds ``end`` and writes the ids with each document's place in
    its partition. The partitions' token totals, one number each, then give every document its global
    offset, and the second pass cuts it. Only the last window is not full.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` (the window) and ``offset`` in it. A document over a border has a piece on either
    side. Null and empty texts give a piece of the end token alone. Repeated rows are packed each.
    ``tokenizer_file`` is read by the driver and must drop white space between words.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    tokens = freeze(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_tokenize(definition, end), "doc_id long, part int, before long, doc_tokens long, ids binary")
    )
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n")).orderBy("part").collect()
    bases, total = {}, 0
    for row in totals:
        bases[row.part] = total
        total += row.n
    return (
        tokens.select("doc_id", "part", "before", "doc_tokens", "ids")
        .mapInArrow(_cut(bases, window), ", ".join(f"{c} long" for c in PIECE_COLUMNS))
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in windows of 4096 tokens."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
