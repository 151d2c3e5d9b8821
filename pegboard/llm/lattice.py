"""Document likelihood over the subword lattice of an existing vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pegboard.llm.words import mix, text_pieces, word_hashes, word_spans
from pegboard.session import freeze

#: Weight that smooths word counts in the base model and piece counts in the lattice.
SMOOTHING = 0.1
#: Count that every seen word gives up to the lattice.
DISCOUNT = 0.6
#: Frequent words that every task holds; all others are looked up by a join.
FREQUENT_WORDS = 1 << 18
#: Hash bits that address a frequent word. Of two with the same address one is looked up by the join.
ADDRESS_BITS = 21
#: Groups of training texts with word counts of their own: the most frequent ones, and the rest together.
GROUPS = 5

_WORD_START = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """All segmentations of words into pieces with known log probabilities (natural logarithm)."""

    def __init__(self, pieces: list[str], scores: np.ndarray):
        hashes = self._hashes(pieces)
        order = np.argsort(hashes)
        self.hashes, self.scores, self.numbers = hashes[order], np.asarray(scores)[order], order
        self.unknown = float(np.min(scores))
        self.longest = max(map(len, pieces))

    @staticmethod
    def _hashes(pieces: list[str]) -> np.ndarray:
        out = np.zeros(len(pieces), dtype=np.uint64)
        for k, piece in enumerate(pieces):
            value = 0
            for c in piece:
                value = (value * int(_BASE) + ord(c) + 1) & (2**64 - 1)
            out[k] = value
        return mix(out)

    def _arcs(self, chars: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """For words of one length: per span the score of its piece and the piece's place, -1 if none.

        A character without a piece of its own is spelt in bytes at the lowest score each.
        """
        n, arcs = chars.shape[1], {}
        for i in range(n):
            value = np.zeros(len(chars), dtype=np.uint64)
            for j in range(i + 1, min(n, i + self.longest) + 1):
                value = value * _BASE + (chars[:, j - 1] + np.uint64(1))
                key = mix(value)
                at = np.minimum(np.searchsorted(self.hashes, key), len(self.hashes) - 1)
                found = self.hashes[at] == key
                score = np.where(found, self.scores[at], -np.inf)
                if j == i + 1:
                    width = 1 + (chars[:, i] > 0x7F) + (chars[:, i] > 0x7FF) + (chars[:, i] > 0xFFFF)
                    score = np.where(found, score, width * self.unknown)
                elif not found.any():
                    continue
                arcs[i, j] = score, np.where(found, at, -1)
        return arcs

    def _by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and code points, with the sign for a word's start, of words of equal length."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(sizes):
            places = np.flatnonzero(sizes == size)
            for part in np.array_split(places, 1 + len(places) * (size + 1) // 200_000):
                text = "".join(_WORD_START + words[k] for k in part)
                points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
                yield part, points.reshape(len(part), size + 1)

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """Log probability of each word, summed over its segmentations by forward recursion."""
        out = np.zeros(len(words))
        for places, chars in self._by_length(words):
            out[places] = self._forward(chars, self._arcs(chars))[-1]
        return out

    def _forward(self, chars: np.ndarray, arcs: dict) -> list[np.ndarray]:
        ends = [np.zeros(len(chars))]
        for j in range(1, chars.shape[1] + 1):
            total = np.full(len(chars), -np.inf)
            for i in range(max(0, j - self.longest), j):
                if (i, j) in arcs:
                    total = np.logaddexp(total, ends[i] + arcs[i, j][0])
            ends.append(total)
        return ends

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``words``, each taken ``counts`` times."""
        out = np.zeros(len(self.hashes))
        for places, chars in self._by_length(words):
            arcs, n = self._arcs(chars), chars.shape[1]
            ends = self._forward(chars, arcs)
            rests = [np.zeros(len(chars))]
            for i in range(n - 1, -1, -1):
                total = np.full(len(chars), -np.inf)
                for j in range(i + 1, min(n, i + self.longest) + 1):
                    if (i, j) in arcs:
                        total = np.logaddexp(total, arcs[i, j][0] + rests[n - j])
                rests.append(total)
            for (i, j), (score, place) in arcs.items():
                share = np.exp(ends[i] + score + rests[n - j] - ends[n]) * counts[places]
                some = place >= 0
                out += np.bincount(place[some], share[some], len(out))
        result = np.zeros(len(out))
        result[self.numbers] = out
        return result


def lower_case_pieces(model_file: str) -> list[str]:
    """Pieces of a SentencePiece model that text with A-Z lower-cased can hold, most frequent first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    order = sorted(range(model.get_piece_size()), key=lambda k: -model.get_score(k))
    pieces = [model.id_to_piece(k) for k in order if not (model.is_control(k) or model.is_byte(k) or model.is_unknown(k))]
    return [p for p in pieces if not any("A" <= c <= "Z" for c in p)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each piece of a batch with their number in each group; other texts have the last number."""
    for batch in batches:
        group = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, last, data, offsets in text_pieces(batch.column(0)):
            folded, starts, ends, before = word_spans(data, offsets)
            if not len(starts):
                continue
            hashes, at, inverse = np.unique(word_hashes(folded, starts, ends), return_index=True, return_inverse=True)
            cell = inverse * (GROUPS + 1) + np.repeat(group[first:last], np.diff(before))
            counts = np.bincount(cell, minlength=len(hashes) * (GROUPS + 1)).reshape(-1, GROUPS + 1)
            body = folded.tobytes()
            yield pa.record_batch([
                pa.array(hashes.view(np.int64)), pa.array([body[a:b] for a, b in zip(starts[at], ends[at])], pa.binary()),
                *(pa.array(counts[:, g]) for g in range(GROUPS)),
            ], names=["h", "word", *COUNTS])


def _expect(lattice: Lattice):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(lattice.hashes))
        for batch in batches:
            words = [w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            total += lattice.expected_counts(words, batch.column(1).to_numpy())
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["piece", "n"])
    return run


COUNTS = [f"n{g}" for g in range(GROUPS)]
SCORES = ["known", "base", *(f"score{g}" for g in range(GROUPS))]


def _score_words(lattice: Lattice, tokens: np.ndarray, types: np.ndarray):
    """Base and model log10 probabilities of every word of the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w.decode("utf-8", "replace") for w in batch.column(1).to_pylist()]
            counts = np.stack([c.to_numpy() for c in batch.columns[2:]])
            scores = word_scores(counts, lattice.log_likelihood(words), tokens, types)
            total = counts.sum(axis=0)
            yield pa.record_batch([batch.column(0), pa.array(total), pa.array(np.minimum(total, 1).astype(float)), *map(pa.array, scores)],
                                  names=["h", "n", *SCORES])
    return run


def word_scores(counts: np.ndarray, lattice: np.ndarray, tokens: np.ndarray, types: np.ndarray) -> list[np.ndarray]:
    """Log10 probability of words by total counts with additive smoothing, and in each group's model.

    ``counts`` has a row per group; ``tokens`` and ``types`` have the groups' totals, then those of all
    groups together. A seen word counts as one more arc that spans it whole, beside its segmentations
    into pieces: each group gives a discount to the model of all groups, and that one to the lattice.
    """
    total = counts.sum(axis=0)
    base = np.log10((total + SMOOTHING) / (tokens[-1] + SMOOTHING * (types[-1] + 1)))

    def backed(count: np.ndarray, below: np.ndarray, n: int, distinct: int) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(np.maximum(count - DISCOUNT, 0) / (n + 1)), np.log((DISCOUNT * distinct + 1) / (n + 1)) + below)

    overall = backed(total, lattice, tokens[-1], types[-1])
    return [base, *(backed(c, overall, n, d) / np.log(10) for c, n, d in zip(counts, tokens, types))]


def _sum_texts(table):
    """Sums over the frequent words of each text, and the hashes of its other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address, hashes, values = table.value
        for batch in batches:
            for first, last, data, offsets in text_pieces(batch.column(2)):
                folded, starts, ends, before = word_spans(data, offsets)
                h = word_hashes(folded, starts, ends)
                at = address[h >> np.uint64(64 - ADDRESS_BITS)]
                found = hashes[at] == h
                row = np.repeat(np.arange(last - first), np.diff(before))
                sums = [np.bincount(row[found], v[at[found]], last - first) for v in values]
                rest = np.concatenate([[0], np.cumsum(np.bincount(row[~found], minlength=last - first))])
                yield pa.record_batch([
                    batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first),
                    pa.array(np.diff(before).astype(np.int64)), *map(pa.array, sums),
                    pa.ListArray.from_arrays(pa.array(rest.astype(np.int32)), pa.array(h[~found].view(np.int64))),
                ], names=["doc_id", "digest", "n_words", *SCORES, "rest"])
    return run


def score_documents(documents: DataFrame, training: Column, group: Column, vocabulary: list[str]) -> DataFrame:
    """Log10 probability of every text (``doc_id``, ``text``) under a model of the ``training`` rows.

    Texts are words, with A-Z lower-cased, and one end each. A word's probability sums over all ways to
    spell it with the pieces of an existing vocabulary (most frequent first). Their scores start from
    that order and are fitted to the training words by one pass of expected counts. Words seen in
    training also count whole. ``group``, such as the language, splits the training texts: each of the most
    frequent groups has word probabilities of its own, and a text's probability is the sum over the groups,
    whatever its own group is.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (word counts with additive smoothing) and ``score``. Null texts
    count as empty: they have the end only. Repeated rows are scored each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    known = F.coalesce(training, F.lit(False))
    sizes = documents.where(known).groupBy(group.alias("name")).count().orderBy(F.desc("count"), "name").collect()
    names = [row.name for row in sizes if row.name is not None][:GROUPS - 1]
    number = F.coalesce(F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), group.cast("string")), F.lit(0))
    number = F.when(~known, GROUPS).when(number > 0, number - 1).otherwise(GROUPS - 1).cast("int")
    ends = np.zeros(GROUPS, dtype=np.int64)
    for row in sizes:
        ends[names.index(row.name) if row.name in names else GROUPS - 1] += row["count"]

    counts = freeze(
        documents.select(text, number.alias("number"))
        .mapInArrow(_count_words, "h long, word binary, " + ", ".join(f"{c} long" for c in COUNTS))
        .groupBy("h", "word").agg(*(F.sum(c).alias(c) for c in COUNTS))
    )
    everywhere = sum((F.col(c) for c in COUNTS[1:]), F.col(COUNTS[0]))
    sums = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in [*map(F.col, COUNTS), everywhere]),
                      *(F.count_if(c > 0) for c in [*map(F.col, COUNTS), everywhere])).first()
    ended = np.append(ends, ends.sum())
    tokens, types = np.array(sums[:GROUPS + 1]) + ended, np.array(sums[GROUPS + 1:]) + (ended > 0)

    prior = 1 / (np.arange(len(vocabulary)) + 10.0)
    lattice = Lattice(vocabulary, np.log(prior / prior.sum()))
    expected = np.full(len(vocabulary), SMOOTHING)
    for row in (counts.select("word", everywhere.alias("n")).where("n > 0").mapInArrow(_expect(lattice), "piece long, n double")
                .groupBy("piece").agg(F.sum("n").alias("n")).collect()):
        expected[row.piece] += row.n
    lattice = Lattice(vocabulary, np.log(expected / expected.sum()))

    columns = ", ".join(f"{c} double" for c in SCORES)
    words = freeze(counts.mapInArrow(_score_words(lattice, tokens, types), f"h long, n long, {columns}"))
    table = documents.sparkSession.sparkContext.broadcast(_frequent(words))
    kind = documents.schema["doc_id"].dataType.simpleString()
    partly = documents.select("doc_id", F.xxhash64("text").alias("digest"), text).mapInArrow(
        _sum_texts(table), f"doc_id {kind}, digest long, n_words long, {columns}, rest array<long>")
    first = F.coalesce(F.col("at") == 0, F.lit(True))
    looked_up = (
        partly.select("*", F.posexplode_outer("rest").alias("at", "h"))
        .select("doc_id", "digest", *(F.when(first, F.col(c)).otherwise(0).alias(c) for c in ["n_words", *SCORES]),
                first.cast("long").alias("copies"), F.coalesce("h", "digest").alias("h"), F.col("h").isNotNull().alias("open"))
        .alias("d").join(words.alias("w"), "h", "left")
    )
    copies = F.sum("copies")
    add = lambda c: (F.sum(F.col(f"d.{c}") + F.when(F.col("open"), F.col(f"w.{c}")).otherwise(0)) / copies).alias(c)
    last = word_scores(ends[:, None], np.array([-np.log(tokens[-1] + 1)]), tokens, types)
    share = np.log10((ends + 1) / (ends.sum() + GROUPS))
    groups = F.array(*(F.col(f"score{g}") + float(last[g + 1][0] + share[g]) for g in range(GROUPS)))
    best = F.array_max("groups")
    return (
        looked_up.groupBy("doc_id", "digest").agg((F.sum("n_words") / copies).alias("n_words"), *map(add, SCORES), copies.alias("copies"))
        .withColumn("groups", groups).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc_id", (~known).alias("held_out"), (F.col("n_words") + 1).cast("long").alias("n_tokens"),
                (F.round("known") + int(ends.sum() > 0)).cast("long").alias("n_known"), F.lit(int(tokens[-1])).cast("long").alias("train_tokens"),
                (F.col("base") + float(last[0][0])).alias("base_score"),
                (best + F.log10(F.aggregate("groups", F.lit(0.0), lambda t, x: t + F.pow(F.lit(10.0), x - best)))).alias("score"))
    )


def _frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The most frequent words: hash address to place, hashes, and the columns SCORES."""
    top = words.orderBy(F.desc("n"), "h").limit(FREQUENT_WORDS).toArrow()
    hashes = np.append(top["h"].to_numpy().view(np.uint64), np.uint64(0))
    address = np.full(1 << ADDRESS_BITS, len(hashes) - 1, dtype=np.int32)
    address[hashes[:-1] >> np.uint64(64 - ADDRESS_BITS)] = np.arange(len(hashes) - 1)
    return address, hashes, [np.append(top[c].to_numpy(), 0.0) for c in SCORES]


def likelihood_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, learnt from nine tenths of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    training = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) != 0
    return score_documents(documents, training, F.col("lang"), lower_case_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
