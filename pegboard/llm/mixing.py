"""A mix of sources at target weights, chosen by hash thresholds, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pegboard.session import freeze

#: Bits of a document's place in its source's order, and of one histogram's buckets.
POINT_BITS = 40
BUCKET_BITS = 10
#: Most sources whose plan every task holds.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of bytes other than space and the controls 0x09-0x0D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Share the total size among the sources by weight, none above ``most`` times its own size.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources by code point, null last,
    take the weights in turn. What a full source can't take is shared again by weight: all the
    others stand at one level per unit of weight, the highest that any number of full sources gives.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    by_room = Window.orderBy("room", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = (F.col("source_size") * most).cast("double")
    full = F.coalesce(F.sum("limit").over(by_room), F.lit(0.0))
    resting = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room), F.lit(0))
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
        .withColumn("limit", limit).withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - full) / resting)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _point() -> Column:
    """Where a document stands in the order in which its source gives documents."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - POINT_BITS)


def mix_plan(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """What each source gives: ``passes`` over all its documents, and one over those with a ``point`` below ``bound``.

    ``sized`` has ``source``, ``size`` and ``point`` per document. The bound comes from histograms of size by
    source and leading hash bits: the bucket in which the rest of the target runs out is dealt out by
    the next bits, until one point is left, which is taken if that brings the source nearer to its target.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = freeze(
        source_targets(sizes, weights, most).withColumn("passes", passes)
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("bound", F.lit(0).cast("long")).withColumn("last", F.lit(0).cast("long"))
    )
    same = F.col("s.source").eqNullSafe(F.col("p.source"))
    for low in range(POINT_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("point", low)
        inside = F.shiftright("point", low + BUCKET_BITS) == F.col("bound")
        sums = (
            sized.alias("s").join(plan.select("source", "bound").alias("p"), same & inside)
            .groupBy("s.source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
            .withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("bucket")))
        )
        over = F.col("upto") > F.col("rest")
        found = (
            sums.alias("s").join(plan.select("source", "rest").alias("p"), same)
            .groupBy("s.source").agg(
                F.min(F.when(over, F.col("bucket"))).alias("bucket"),
                F.coalesce(F.max(F.when(~over, F.col("upto"))), F.lit(0)).alias("used"),
                F.min(F.when(over, F.col("upto"))).alias("next"))
        )
        plan = freeze(
            plan.alias("p").join(found.alias("s"), same, "left")
            .select("p.source", "source_size", "target", "passes", (F.col("rest") - F.coalesce("used", F.lit(0))).alias("rest"),
                    F.coalesce("bucket", F.lit(1 << POINT_BITS)).alias("bound"),
                    (F.col("next") - F.coalesce("used", F.lit(0))).alias("last"))
        )
    nearer = F.coalesce(F.col("last") < 2 * F.col("rest"), F.lit(False)).cast("long")
    return plan.select("source", "source_size", "target", "passes", (F.col("bound") + nearer).alias("bound"))


def _joined(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents as ``row`` beside their source's line of the plan. Few sources go to every task; more are joined by a shuffle."""
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    named = plan.withColumnRenamed("source", "plan_source")
    return documents.join(named, F.col("row.source").eqNullSafe(F.col("plan_source")))


def _sized(documents: DataFrame) -> DataFrame:
    return freeze(documents.select("doc_id", "source", word_count(F.col("text").cast("string")).alias("size"), _point().alias("point")))


def _times(point: Column) -> Column:
    return (F.col("passes") + (point < F.col("bound")).cast("long")).cast("long")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How many words the mix takes of each document (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` (words), ``source``, ``source_size``, ``target`` (the source's) and
    ``taken`` (words taken, repeats counted). The choice depends on the rows alone, so reruns agree. Null and
    empty texts have size 0, null sources are a source. Rows equal in id and text are taken or left together.
    """
    sized = _sized(documents)
    joined = _joined(sized.select(F.struct("*").alias("row")), mix_plan(sized, weights, most))
    return joined.select("row.doc_id", "row.size", "row.source", "source_size", "target",
                         (F.col("row.size") * _times(F.col("row.point"))).alias("taken"))


def documents_of_mix(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The rows of ``documents`` that the mix takes, each as often as it takes them."""
    plan = mix_plan(_sized(documents), weights, most)
    rows = documents.select(F.struct(*documents.columns).alias("row"), _point().alias("point"))
    return (
        _joined(rows, plan).withColumn("times", _times(F.col("point"))).where("times > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
    )


def documents_in_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix of all sources takes of each document."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
