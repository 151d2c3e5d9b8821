"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products within cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegboard.llm.graph import connected_components, pair_blocks, spanning_links
from pegboard.session import freeze

#: Vectors per cell that the number of cells aims at, and the most cells.
CELL_VECTORS = 2000
MOST_CELLS = 1024
#: Sample vectors per cell that the centres are fitted on, and rounds of fitting.
SAMPLE_PER_CELL = 32
ROUNDS = 8
#: Allowance for rounding in cosines.
ROUNDING = 1e-9
#: Vectors of one block.
BLOCK_VECTORS = 1500


def fit_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means on unit vectors; starts from evenly spaced rows of the sample."""
    centres = sample[np.linspace(0, len(sample) - 1, cells).astype(int)].copy()
    for _ in range(ROUNDS):
        own = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def _unit_rows(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _assign(centres: dict[int, np.ndarray], threshold: float):
    """Own cell and visited cells with higher numbers of every vector.

    Unit vectors x and y of cosine ``threshold`` or more are at most ``reach`` apart. If y is at least as
    similar to centre d as to c, then x . (c - d) <= (x - y) . (c - d) <= reach * |c - d|. So x visits every
    cell d for which that holds, and meets all vectors there that it can link with.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * threshold) + ROUNDING)
    apart = {size: np.sqrt(np.maximum(0, (c**2).sum(axis=1)[:, None] + (c**2).sum(axis=1) - 2 * c @ c.T)) for size, c in centres.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pa.compute.list_value_length(batch.column(1)))
            cells: list[list[int]] = [[0]] * len(batch)
            for size in np.unique(sizes):
                if int(size) in centres:
                    at = np.flatnonzero(sizes == size)
                    near = _unit_rows(batch.column(1).take(pa.array(at))) @ centres[int(size)].T
                    own = near.argmax(axis=1)
                    border = reach * apart[int(size)][own] + ROUNDING
                    visits = (near >= near.max(axis=1, keepdims=True) - border) & (np.arange(near.shape[1]) > own[:, None])
                    for k, i in enumerate(at):
                        cells[i] = [int(own[k]), *np.flatnonzero(visits[k]).tolist()]
            yield pa.record_batch([batch.column(0), pa.array(cells, pa.list_(pa.int32()))], names=["rep", "cells"])
    return run


def _compare(threshold: float):
    """Links of one pair of blocks: per vector the linked vectors, and a spanning forest of the links."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
        unit = _unit_rows(pa.array(rows["embedding"]))
        block, home = rows["block"].to_numpy(), rows["home"].to_numpy()
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        linked &= home[:, None] | home[None, :]
        if rows["p"].iloc[0] != rows["q"].iloc[0]:
            linked &= block[:, None] != block[None, :]
        a, b = spanning_links(linked)
        count = linked @ copies
        some = np.flatnonzero(count)
        return pd.DataFrame({"a": np.concatenate([ids[some], ids[a]]),
                             "b": np.concatenate([ids[some], ids[b]]),
                             "n": np.concatenate([count[some], np.zeros(len(a), np.int64)])})
    return run


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is ``threshold`` or more, and keep one per group.

    ``embeddings`` needs ``vec_id``, ``embedding`` and ``label``; more columns are ignored. Returns
    one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest ``vec_id`` reachable, itself included) and ``kept`` (``vec_id`` is ``component_id``).

    Equal vectors of a label are compared once, as one class. Spherical k-means centres, fitted on
    at most MOST_CELLS * SAMPLE_PER_CELL vectors, give every vector a cell of its own; near a border
    it also visits the other cells that can hold a vector it links with, so every such pair is compared
    once, in the cell with the higher number.
    A cell's vectors are compared in pairs of blocks of bounded size.

    Vectors that are null, empty, all zero, or hold null or non-finite components link with nothing,
    as do vectors without label and vectors of different length. Without ``vec_id``, a vector counts
    as a link for its copies only if one of them has an id.
    """
    unlike = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~unlike
              & F.exists("embedding", lambda x: x != 0))
    key = F.when(usable, F.struct(F.xxhash64("label", "embedding").alias("x"), F.hash("embedding", "label").alias("y")))
    named = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").withColumn("key", key)
    classes = freeze(
        named.where("key IS NOT NULL").groupBy("key")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"),
             F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding"))
    )
    comparable = classes.where("rep IS NOT NULL")
    cells = comparable.select("rep", "embedding").mapInArrow(_assign(_centres(comparable), threshold), "rep long, cells array<int>")
    placed = freeze(
        cells.select("rep", F.posexplode("cells").alias("k", "cell"))
        .join(comparable.select("rep", "label", "size"), "rep")
        .select("rep", (F.col("k") == 0).alias("home"), "label", "size", "cell")
    )
    group = ["label", "size", "cell"]
    sizes = freeze(placed.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")))
    pairs = pair_blocks(placed.join(sizes, group), group, F.xxhash64("rep"), "blocks")
    links = freeze(
        pairs.join(comparable.select("rep", "copies", "embedding"), "rep")
        .groupBy(*group, "p", "q").applyInPandas(_compare(threshold), "a long, b long, n long")
    )
    counts = links.where("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("links"))
    components = connected_components(links.where("a <> b").select("a", "b")).withColumnRenamed("node", "rep")
    result = freeze(
        classes.select("key", "rep", "copies").join(counts, "rep", "left").join(components, "rep", "left")
        .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id"))
    )
    return (
        named.select("vec_id", "key").join(result, "key", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Centres per vector length, fitted on a sample whose size depends on the number of cells only."""
    centres = {}
    for size, count in vectors.groupBy("size").count().orderBy(F.desc("count")).limit(16).collect():
        cells = int(min(MOST_CELLS, max(1, count // CELL_VECTORS)))
        if cells > 1:
            sample = (vectors.where(F.col("size") == size).orderBy(F.xxhash64("rep")).limit(cells * SAMPLE_PER_CELL)
                      .select("embedding").toArrow().column(0).combine_chunks())
            centres[size] = fit_centres(_unit_rows(sample), cells)
    return centres


def labelled_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table at a cosine of 0.98."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
