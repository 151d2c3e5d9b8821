"""Document fingerprints from closed syncmers over words, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words of a k-mer and of the inner substrings whose smallest hash must lie at an edge.
KMER = 8
INNER = 2
#: Documents that one range of ids aims at, and the most ranges (a square number).
RANGE_DOCUMENTS = 64
MOST_RANGES = 64 * 64


#: The upper half of an anchor is its hash, the lower half the number of its first word.
_HASH = -(1 << 32)
_PLACE = (1 << 32) - 1


def with_anchors(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the number of ``words`` of a text and its syncmer ``anchors`` in order, each with its place.

    A run of KMER words is an anchor if the smallest hash among its inner runs of INNER words is
    the first or the last of them. That depends on the run alone, so an edit elsewhere in the text
    changes no anchor. Repeated runs are anchors at each place. A text with words but without such a run, as short
    ones can be, has its whole word sequence as anchor.
    """
    inner = KMER - INNER + 1
    words = F.transform(F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    runs = F.transform(F.sequence(F.lit(0), F.size("_words") - INNER),
                       lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(INNER)]))
    lowest = lambda i: F.least(*[F.get("_runs", i + k) for k in range(inner)])
    at_edge = lambda i: (lowest(i) == F.get("_runs", i)) | (lowest(i) == F.get("_runs", i + inner - 1))
    starts = F.filter(F.sequence(F.lit(0), F.size("_words") - KMER), at_edge)
    anchor = lambda h, i: h.bitwiseAND(F.lit(_HASH)).bitwiseOR(i.cast("long"))
    found = F.when(F.size("_words") >= KMER, F.transform(
        starts, lambda i: anchor(F.xxhash64(*[F.get("_words", i + k) for k in range(KMER)]), i)))
    whole = F.when(F.size("_words") > 0, F.array(anchor(F.xxhash64("_words"), F.lit(0)))).otherwise(F.array().cast("array<bigint>"))
    return (
        rows.withColumn("_words", words)
        .withColumn("_runs", F.when(F.size("_words") >= KMER, runs))
        .withColumn("_found", found)
        .withColumn(name, F.struct(F.size("_words").alias("words"), F.when(F.size("_found") > 0, F.col("_found")).otherwise(whole).alias("anchors")))
        .drop("_words", "_runs", "_found")
    )


def fingerprint(text: str) -> Column:
    """Anchors in text order, each as eight hexadecimal digits of its hash and eight of its place; empty for a text without words."""
    return F.array_join(F.transform(f"{text}.anchors", lambda a: F.lower(F.lpad(F.hex(a), 16, "0"))), "")


def likeness(a: str, b: str) -> Column:
    """Share of the anchors of two texts that both have at the same place (0 to 1); 1 if both are empty.

    Places count from the start or from the end of the text, so that what follows an insertion or a cut still matches.
    Passages in another order don't.
    """
    def from_end(anchors: Column, words: Column) -> Column:
        return F.transform(anchors, lambda x: x.bitwiseAND(F.lit(_HASH)).bitwiseOR(words.cast("long") - x.bitwiseAND(F.lit(_PLACE))))

    first, other = F.col(a), F.col(b)
    total = F.size(first["anchors"]) + F.size(other["anchors"])
    late = F.array_intersect(from_end(first["anchors"], first["words"]), from_end(other["anchors"], other["words"]))
    # In repetitive texts one place may match twice, from the start and from the end.
    shared = F.least(F.size(F.array_union(F.array_intersect(first["anchors"], other["anchors"]), from_end(late, first["words"]))), F.size(other["anchors"]))
    return F.when(total == 0, 1.0).otherwise(2 * shared / F.greatest(total, F.lit(1)))


def with_next_text(documents: DataFrame) -> DataFrame:
    """Each document's text and anchors with those that follow by ascending ``doc_id``; the first follows the last.

    Documents are dealt out by ranges of ids. Each range also receives the first document of the
    next one, so no task sorts more than a range and no step sorts the whole table.
    """
    ids = documents.agg(F.count("*").alias("n")).first().n
    side = max(1, min(int(MOST_RANGES**0.5), round((ids / RANGE_DOCUMENTS) ** 0.5 + 0.5)))
    cuts = documents.agg(F.percentile_approx("doc_id", [k / side**2 for k in range(1, side**2)] or [0.5], 100 * side**2)).first()[0] or []
    cuts = sorted(set(cuts)) if side > 1 else []
    steps = cuts[side - 1::side]
    below = lambda values: F.size(F.filter(values, lambda c: c <= F.col("doc_id")))
    listed = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    coarse = below(F.array(*map(F.lit, steps)).cast("array<bigint>"))
    place = F.when(F.col("doc_id").isNull(), -1).otherwise(
        coarse * side + below(F.slice(listed, coarse * side + 1, side))) if cuts else F.lit(0)
    rows = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    firsts = documents.groupBy(place.alias("range")).agg(F.min("doc_id").alias("doc_id")).orderBy("range").collect()
    guests = [(firsts[(k + 1) % len(firsts)].doc_id, row.range) for k, row in enumerate(firsts)]
    spark = documents.sparkSession
    heads = F.broadcast(spark.createDataFrame(guests, "head long, range int"))
    visiting = rows.join(heads, F.col("doc_id").eqNullSafe(F.col("head"))).select("doc_id", "text", "range", F.lit(True).alias("guest"))
    everyone = rows.select("doc_id", "text", place.cast("int").alias("range"), F.lit(False).alias("guest")).union(visiting)
    everyone = with_anchors(everyone, "text", "own").withColumn("tie", F.xxhash64("text"))
    order = Window.partitionBy("range").orderBy("guest", "doc_id", "tie")
    return (
        everyone.withColumn("next_text", F.lead("text").over(order)).withColumn("following", F.lead("own").over(order))
        .where("NOT guest").drop("range", "guest", "tie")
    )


def fingerprints_after_edit(documents: DataFrame) -> DataFrame:
    """Fingerprint each document (``doc_id``, ``text``) and an edited version of it.

    The edited text has the last half of its code points (rounded down) replaced by as many from
    the start of the next document, or by all of it if that is shorter. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``: how alike the document's fingerprint is to that of its edited text and to that
    of the next document.

    Null texts count as empty. Documents without id come first; equal ids follow each other in an order
    that their texts fix.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = with_anchors(with_next_text(documents).withColumn("edited", edited), "edited", "changed")
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("own").alias("fingerprint"), fingerprint("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprints_after_edit(spark.read.parquet(f"{sf_dir}/documents.parquet"))
