"""Near-duplicate documents by an inverted index over MinHash signature coordinates."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegboard.llm.graph import connected_components, pair_blocks, spanning_links
from pegboard.llm.words import mix, shingle_sets
from pegboard.session import freeze

#: Coordinates of a signature.
COORDINATES = 32
#: Chance that a pair exactly at the similarity threshold is missed.
MISS = 1e-6
#: Documents and shingles of one block of a candidate group.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 2_000_000

_random = np.random.default_rng(11)
_KEYS = _random.integers(1, 2**62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64)


def match_threshold(percent: int, coordinates: int = COORDINATES) -> int:
    """Equal coordinates that a pair of the given Jaccard similarity reaches but for a chance of MISS."""
    s, below, t = percent / 100, 0.0, 0
    while t < coordinates:
        below += comb(coordinates, t) * s**t * (1 - s) ** (coordinates - t)
        if below > MISS:
            break
        t += 1
    return max(t, 1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Coordinate number and the upper half of the smallest permuted shingle hash, as one long each."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 4096):
        part = (shingles[k:k + 4096, None] ^ _MASKS) * _KEYS
        np.minimum(low, part.min(axis=0), out=low)
    return ((np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)) | (low >> np.uint64(32))).astype(np.int64)


def _summarise(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                if len(shingles):
                    spread = mix(shingles)
                    digests.append(np.array([shingles.sum(dtype=np.uint64), spread.sum(dtype=np.uint64)]).tobytes())
                    signatures.append(_signature(shingles))
                else:
                    digests.append(None)
                    signatures.append(None)
            yield pa.record_batch([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(signatures, pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "digest", "signature"])
    return run


def _colliding(threshold: int):
    """Members of two blocks whose signature equals that of another member in ``threshold`` coordinates or more."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        signatures = np.stack(rows["signature"].to_numpy())
        collisions = np.zeros((len(rows), len(rows)), dtype=np.int8)
        for values in signatures.T:
            collisions += values[:, None] == values
        np.fill_diagonal(collisions, 0)
        return rows.loc[(collisions >= threshold).any(axis=1), ["component", "p", "q", "rep"]]
    return run


def _verified_links(width: int, percent: int):
    """Exact links between the documents of two blocks, reduced to a spanning forest."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["doc_id"].to_numpy()
        sets = list(shingle_sets(pa.array(rows["text"], pa.large_string()), width))
        sizes = np.array([len(s) for s in sets])
        common = shared_counts(sets)
        linked = np.empty(common.shape, dtype=bool)
        for k in range(0, len(ids), 256):
            part = common[k:k + 256].astype(np.int64)
            linked[k:k + 256] = (100 * part >= percent * (sizes[k:k + 256, None] + sizes - part)) & (part > 0)
        a, b = spanning_links(linked)
        return pd.DataFrame({"a": ids[a], "b": ids[b]})
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the intersection sizes of sets of hashes, exact."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    owner, many = owner[order], count[column[order]]
    out = np.zeros(n * n, dtype=np.int32)
    for c in np.unique(many[(many > 1) & (many <= 24)]):
        group = owner[many == c].reshape(-1, c)
        for i in range(c):
            for j in range(i + 1, c):
                out += np.bincount(group[:, i] * n + group[:, j], minlength=n * n) if n < 64 else 0
                if n >= 64:
                    np.add.at(out, group[:, i] * n + group[:, j], 1)
    out = out.reshape(n, n)
    out = out + out.T
    wide = owner[many > 24]
    starts = np.flatnonzero(np.diff(column[order][many > 24], prepend=-1))
    place = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(wide))))
    for k in range(0, len(starts), 4096):
        part = (place >= k) & (place < k + 4096)
        grid = np.zeros((n, min(4096, len(starts) - k)), dtype=np.float32)
        grid[wide[part], place[part] - k] = 1
        out += np.rint(grid @ grid.T).astype(np.int32)
    np.fill_diagonal(out, 0)
    return out


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    ``documents`` needs ``doc_id`` and ``text``; more columns are ignored. Returns one row per
    document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable over links,
    itself included) and ``kept`` (``doc_id`` is ``component_id``).

    1. Documents with the same shingle set form one class, of which only the smallest id goes on.
    2. Each class posts its signature coordinates. Values that nothing else has, and classes with
       fewer shared values than the match threshold T, can't take part in a pair of T collisions and
       are skipped. Of s shared values only the s - T + 1 rarest are merged: two classes with T
       collisions meet in at least one of them, and text that very many documents share comes last.
    3. Classes that meet form candidate groups. In blocks of bounded size, the equal coordinates of
       each pair are counted, and only classes with T collisions go on.
    4. The texts of these confirm the links on the full shingle sets.

    Texts of fewer words than ``width`` count as one shingle. Null and empty texts link with nothing.
    Rows without ``doc_id`` take part through their text, and get a null ``component_id`` if no
    member of their class has an id; they are kept then.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    summary = freeze(texts.mapInArrow(_summarise(width), "doc_id long, n_shingles long, digest binary, signature array<long>"))
    classes = freeze(
        summary.where("digest IS NOT NULL").groupBy("digest")
        .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    )
    threshold = match_threshold(percent)
    groups = _candidate_groups(classes.where("rep IS NOT NULL"), threshold)
    colliding = freeze(
        groups.join(classes.select("rep", "signature"), "rep").groupBy("component", "p", "q")
        .applyInPandas(_colliding(threshold), "component long, p int, q int, rep long")
    )
    links = (
        colliding.withColumnRenamed("rep", "doc_id").join(texts, "doc_id")
        .groupBy("component", "p", "q").applyInPandas(_verified_links(width, percent), "a long, b long")
    )
    components = connected_components(freeze(links)).withColumnRenamed("node", "rep")
    named = freeze(classes.select("digest", "rep").join(components, "rep", "left")
                   .select("digest", F.coalesce("component", "rep").alias("component_id")))
    return (
        summary.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
        .withColumn("component_id", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _candidate_groups(classes: DataFrame, threshold: int) -> DataFrame:
    """Blocks of classes that may hold pairs with ``threshold`` equal coordinates."""
    values = classes.select("rep", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    merged = F.slice(F.array_sort("posts"), F.lit(1), F.size("posts") - threshold + 1)
    posts = freeze(
        values.join(shared, "value").groupBy("rep").agg(F.collect_list(F.struct("n", "value")).alias("posts"))
        .where(F.size("posts") >= threshold)
        .select("rep", F.explode(merged).alias("post")).select("rep", F.col("post.value").alias("value"))
    )
    hubs = freeze(posts.groupBy("value").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1"))
    met = connected_components(posts.join(hubs, "value").where("rep <> hub").select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    members = freeze(met.join(classes.select(F.col("rep").alias("node"), "n_shingles"), "node"))
    sizes = freeze(
        members.groupBy("component").agg(
            F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    )
    rows = members.join(sizes, "component").select("component", F.col("node").alias("rep"), "blocks")
    return pair_blocks(rows, ["component"], F.xxhash64("rep"), "blocks")


def confirmed_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table at a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85)
