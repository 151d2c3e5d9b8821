"""Connected groups of linked rows, and blocks that bound how many rows one task compares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegboard.session import freeze


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, for undirected edges ``a``, ``b`` (long).

    Returns one row (``node``, ``component``) per node with an edge. Each pass hands the
    smallest label among a node's neighbours to the node and to its present root, then halves
    the paths to the roots, so long chains need few passes. Every table that a join deals out
    is written first, which lets Spark split the rows of a hub over many tasks.
    """
    both = freeze(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = freeze(both.groupBy("a").agg(F.min("b").alias("b"))
                    .select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    total = _label_sum(labels)
    while total is not None:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        lower = F.least("component", "near")
        hooked = freeze(
            labels.join(near, "node")
            .select(F.explode(F.array(F.struct("node", lower.alias("component")),
                                      F.struct(F.col("component").alias("node"), lower.alias("component")))).alias("x"))
            .groupBy(F.col("x.node").alias("node")).agg(F.min("x.component").alias("component"))
        )
        roots = hooked.select(F.col("node").alias("component"), F.col("component").alias("root"))
        labels = freeze(hooked.join(roots, "component").select("node", F.col("root").alias("component")))
        before, total = total, _label_sum(labels)
        if total == before:
            break
    return labels


def _label_sum(labels: DataFrame):
    """Labels only ever fall, so an equal sum means that none changed."""
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]


def pair_blocks(rows: DataFrame, group: list[str], row_hash: Column, blocks: str) -> DataFrame:
    """Deal each group's rows into ``blocks`` blocks and repeat each row for every pair of blocks.

    Adds ``block``, ``p`` and ``q`` (p <= q): the rows with equal group, ``p`` and ``q`` are those
    of two blocks, so every pair of rows of a group meets in one place and no place holds more
    than two blocks. A group of one block isn't repeated.
    """
    dealt = rows.withColumn("block", F.pmod(row_hash, F.col(blocks)).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int")),
                        lambda k: F.struct(F.least("block", k).alias("p"), F.greatest("block", k).alias("q")))
    return dealt.withColumn("pair", F.explode(pairs)).select("*", "pair.p", "pair.q").drop("pair", blocks)


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a spanning forest of the graph with this symmetric Boolean matrix."""
    fresh = np.ones(len(linked), dtype=bool)
    left, right = [], []
    for root in range(len(linked)):
        if not fresh[root]:
            continue
        fresh[root] = False
        open_nodes = [root]
        while open_nodes:
            x = open_nodes.pop()
            found = np.flatnonzero(linked[x] & fresh)
            fresh[found] = False
            left.append(np.full(len(found), x))
            right.append(found)
            open_nodes.extend(found.tolist())
    return np.concatenate(left or [np.zeros(0, int)]), np.concatenate(right or [np.zeros(0, int)])
