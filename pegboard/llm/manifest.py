"""Merkle manifest of a dataset: one root digest vouches for all rows, and every row carries its own proof."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegboard.session import work_folder

def record_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values as binary; each value is `-` if null, else its UTF-8 byte count, `:` and the value."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def as_text(digests: Column | str) -> Column:
    """Binary digests as lower-case hexadecimal text."""
    return F.lower(F.hex(digests))


def _combined(*digests: Column | str) -> Column:
    """Digest of the text of several digests."""
    return F.unhex(F.sha2(as_text(F.concat(*digests)), 256))


def fold_proof(leaf: Column | str, proof: str) -> Column:
    """The root that a leaf digest leads to by its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda own, level: _combined(level["before"], own, level["after"]))


def proof_digest(proof: str) -> Column:
    """Digest of all sibling digests of a proof, level by level from the leaf, left to right."""
    siblings = F.transform(proof, lambda level: as_text(F.concat(level["before"], level["after"])))
    return F.unhex(F.sha2(F.array_join(siblings, ""), 256))


def _written(rows: DataFrame) -> DataFrame:
    """Write rows to a folder of their own and read them from there.

    Unlike checkpointed rows, these carry no constraints along, which would multiply from level to level.
    """
    folder = work_folder(rows.sparkSession, "manifest")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``number`` (from 0, in order) and ``nodes`` (leaves in all) within each ``tree``, which may hold any share of the rows.

    Ranges of sorted leaves are numbered on their own and moved by the sizes of the tree's earlier ranges.
    """
    ranges = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _written(leaves.repartitionByRange(ranges, "tree", *order).withColumn("range", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    sizes = (
        dealt.groupBy("tree", "range").agg(F.count("*").alias("size"))
        .select("tree", "range", F.sum("size").over(tree).alias("nodes"),
                (F.sum("size").over(tree.orderBy("range")) - F.col("size")).alias("earlier"))
    )
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return (
        dealt.withColumn("place", place).join(sizes, ["tree", "range"])
        .withColumn("number", F.col("earlier") + F.col("place")).drop("range", "place", "earlier")
    )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Join every node with the others of its run; adds their digests ``before`` and ``after`` it, joined in order.

    Merge joins spare the driver the broadcasts of the many small upper levels.
    """
    slot = (F.col("number") % arity).cast("int")
    met = nodes
    for shift in range(1, arity):
        sibling = F.col("number").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("number") - slot + (slot + shift) % arity
        others = nodes.select("tree", F.col("number").alias("sibling"), F.col("digest").alias(f"sibling_{shift}"))
        met = met.withColumn("sibling", sibling).join(others.hint("merge"), ["tree", "sibling"], "left").drop("sibling")
    found = F.array(*[f"sibling_{shift}" for shift in range(1, arity)])
    joined = lambda some: F.aggregate(F.filter(some, lambda d: d.isNotNull()), F.lit(bytearray()), lambda a, d: F.concat(a, d))
    return (
        met.withColumn("before", joined(F.slice(found, F.lit(arity) - slot, slot)))
        .withColumn("after", joined(F.slice(found, F.lit(1), F.lit(arity - 1) - slot)))
        .drop(*[f"sibling_{shift}" for shift in range(1, arity)])
    )


def _ascend(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees with each node's siblings, and one root node per tree."""
    nodes = _written(leaves)
    widest = nodes.agg(F.max("nodes")).first()[0] or 0
    levels = []
    while widest > 1 or not levels:
        levels.append(_written(_with_siblings(nodes, arity)))
        parent = F.when(F.col("nodes") > 1, _combined("digest", "after")).otherwise(F.col("digest"))
        nodes = levels[-1].where(F.col("number") % arity == 0).select(
            "tree", F.floor(F.col("number") / arity).alias("number"), F.ceil(F.col("nodes") / arity).alias("nodes"), parent.alias("digest"))
        widest = -(-widest // arity)
    return levels, nodes


def _descend(levels: list[DataFrame], proofs: DataFrame, arity: int) -> DataFrame:
    """Hand the proofs of the trees' roots (``tree``, ``proof``) down to the leaves, one join a level.

    Proofs of the levels above the leaves, together no more than these, are written in between, so that no plan grows long.
    """
    proofs = proofs.withColumn("parent", F.lit(0).cast("long"))
    for height, level in reversed(list(enumerate(levels))):
        step = F.when(F.col("nodes") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast("array<struct<before:binary,after:binary>>"))
        proofs = (
            level.withColumn("parent", F.floor(F.col("number") / arity)).join(proofs.hint("merge"), ["tree", "parent"])
            .withColumn("proof", F.concat(step, "proof"))
            .drop("parent", "nodes", "digest", "before", "after").withColumnRenamed("number", "parent")
        )
        if height:
            proofs = _written(proofs)
    return proofs.drop("parent")


def build_manifest(rows: DataFrame, leaf: str, group: str, order: str, arity: int = 2) -> DataFrame:
    """Prove that every row belongs to the dataset.

    ``leaf`` holds each row's digest (see ``record_digest``). Per ``group``, leaves ascend by ``order``. While a
    group has several nodes, every ``arity`` consecutive ones (the last run may hold fewer, even one) become the
    digest of their digests; the last one is its ``subroot``. The subroots, in order of their groups,
    lead to the ``root`` in the same way. Returns the given columns with ``proof`` (the siblings on
    each level from the leaf to the root), ``subroot`` and ``root``; columns of these names are replaced.

    Every level joins the nodes with the computed numbers of their siblings, and the first node of each
    run emits the parent. Texts aren't read again after their digest, so very long ones cost nothing more.

    Null groups and null ``order`` values come first. Rows with equal group and order follow
    each other by digest; equal rows are leaves of their own. An empty table gives an empty result.
    """
    kept = rows.drop("proof", "subroot", "root")
    # A prefix keeps a null group apart from an empty one, and before it.
    tree = F.when(F.col(group).isNotNull(), F.concat(F.lit("="), F.col(group).cast("string"))).otherwise("")
    leaves = _written(kept.select(tree.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*kept.columns).alias("row")))
    levels, subroots = _ascend(_numbered(leaves, ["order", "digest"]).drop("order"), arity)
    subroots = _written(subroots.select("tree", "digest"))
    tops, roots = _ascend(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"]), arity)
    root = roots.first()
    start = roots.select("tree", F.array().cast("array<struct<before:binary,after:binary>>").alias("proof"))
    upper = _written(_descend(tops, start, arity).select(F.col("group").alias("tree"), "proof").join(
        subroots.withColumnRenamed("digest", "subroot"), "tree"))
    return _descend(levels, upper, arity).select("row.*", "proof", "subroot", F.lit(root and root.digest).cast("binary").alias("root"))


def check_received(rows: DataFrame, columns: list[str], received: dict[str, str], group: str, order: str) -> DataFrame:
    """Manifest of ``rows`` over ``columns``, and whether a received copy of each row still proves to be part of it.

    ``received`` names, for columns that the copy may have changed, the column with the received value. Returns
    ``order`` and, as hexadecimal text, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (over all siblings of
    the proof) and ``folded_root``, to which the received row leads by the original proof; ``verified``
    says whether that is the root. Nulls in any column are values of their own; see ``build_manifest`` for order and ties.
    """
    leaves = rows.select(F.col(group).alias("group"), F.col(order).alias("order"), record_digest(*columns).alias("leaf"),
                         record_digest(*[received.get(c, c) for c in columns]).alias("received"))
    proven = build_manifest(leaves, "leaf", "group", "order").withColumn("folded", fold_proof("received", "proof"))
    return proven.select(
        F.col("order").alias(order), *[as_text(c).alias(c) for c in ("leaf", "subroot", "root")],
        as_text(proof_digest("proof")).alias("proof_sha256"), as_text("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"))
