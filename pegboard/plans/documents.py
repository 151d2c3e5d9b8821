"""Totals of purchase-order documents, whichever way they came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pegboard.plans.masters import min_price_per_material
from pegboard.sources.tables import Tables

DOCUMENT_COLUMNS = ["origin", "source_ref", "supplier_key", "line_count", "total_amount", "earliest_due_date"]


def document_key(reference: str) -> F.Column:
    """A document reference without its spacing, dashes and case; NULL if it names no document."""
    readable = F.col(reference).rlike("[A-Za-z]") & ~F.ltrim(reference).startswith("#")
    return F.when(readable, F.upper(F.regexp_replace(reference, "[^A-Za-z0-9]", "")))


def _totals(lines: DataFrame, origin: str, line_count: F.Column) -> DataFrame:
    """Totals of lines that carry ``source_ref``, ``supplier_key``, ``qty``, ``price`` and ``due``."""
    amount = F.col("qty") * F.coalesce("price", F.lit(0.0))
    return lines.groupBy("source_ref", "supplier_key").agg(
        line_count.alias("line_count"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
        F.min("due").alias("earliest_due_date"),
    ).withColumn("origin", F.lit(origin)).select(*DOCUMENT_COLUMNS)


def po_document_totals(t: Tables) -> DataFrame:
    """Lines, amount and earliest due date of every consolidated, uploaded and synced document.

    Consolidated requisitions that agree in material, price, customer order and date code are one line. Uploaded rows are lines
    of their own. Of a synced document the newest sync counts, with one line per material at the lowest quoted price.
    """
    no_supplier = F.lit(None).cast("string")
    date_code = F.nullif(F.trim("date_code"), F.lit(""))
    consolidated = t.requisitions.where("consolidation_status = 'CONSOLIDATED' AND cart_id IS NOT NULL").select(
        F.col("cart_id").alias("source_ref"), no_supplier.alias("supplier_key"), F.col("qty_approved").alias("qty"),
        F.col("final_unit_price").alias("price"), F.col("requested_delivery_date").alias("due"),
        F.struct("bom_update", "final_unit_price", "vpo", date_code.alias("date_code")).alias("line"))
    active = t.materials.where("bom_status = 'ACTIVE'").select(F.col("bom_update").alias("material"))
    intake = (
        t.po_intake.dropDuplicates(["intake_id"]).where("order_qty > 0").withColumn("material", F.trim("bom_update"))
        .join(active, "material", "left_semi").withColumn("due", F.coalesce("current_eta", "agreed_date", "requested_date"))
        .withColumnRenamed("order_qty", "qty")
    )
    uploaded = intake.where("channel = 'UPLOAD'").select(
        F.col("session_id").alias("source_ref"), F.lower(F.trim("supplier_name")).alias("supplier_key"), "qty", F.col("unit_price").alias("price"), "due")
    newest = Window.partitionBy("source_ref")
    synced = (
        intake.where("channel = 'SYNC'").withColumn("source_ref", document_key("document_ref")).where("source_ref IS NOT NULL")
        .withColumn("newest", F.max(F.struct("read_at", "session_id")).over(newest)["session_id"]).where("session_id = newest")
        .join(min_price_per_material(t).select(F.col("bom_update").alias("material"), F.col("min_price").alias("price")), "material", "left")
        .select("source_ref", no_supplier.alias("supplier_key"), "qty", "price", "due", "material")
    )
    return (
        _totals(consolidated, "CONSOLIDATED", F.count_distinct("line"))
        .unionByName(_totals(uploaded, "UPLOADED", F.count("*")))
        .unionByName(_totals(synced, "SYNCED", F.count_distinct("material")))
    )


PO_DOCUMENT_TOTALS_QUERY_SQL = """
WITH intake AS (
  SELECT *, trim(bom_update) AS material, coalesce(current_eta, agreed_date, requested_date) AS due
  FROM (SELECT DISTINCT ON (intake_id) * FROM po_intake)
  WHERE order_qty > 0 AND trim(bom_update) IN (SELECT bom_update FROM materials WHERE bom_status = 'ACTIVE')),
synced AS (
  SELECT *, upper(regexp_replace(document_ref, '[^A-Za-z0-9]', '', 'g')) AS ref FROM intake
  WHERE channel = 'SYNC' AND regexp_matches(document_ref, '[A-Za-z]') AND NOT starts_with(trim(document_ref), '#')),
prices AS (SELECT bom_update, min(unit_price) AS price FROM supplier_quotes WHERE unit_price > 0 GROUP BY ALL)
SELECT 'CONSOLIDATED' AS origin, cart_id AS source_ref, NULL AS supplier_key,
       count(DISTINCT (bom_update, final_unit_price, vpo, nullif(trim(date_code), ''))) AS line_count,
       coalesce(sum(qty_approved * coalesce(final_unit_price, 0)), 0) AS total_amount, min(requested_delivery_date) AS earliest_due_date
FROM requisitions WHERE consolidation_status = 'CONSOLIDATED' AND cart_id IS NOT NULL GROUP BY cart_id
UNION ALL
SELECT 'UPLOADED', session_id, lower(trim(supplier_name)), count(*), sum(order_qty * coalesce(unit_price, 0)), min(due)
FROM intake WHERE channel = 'UPLOAD' GROUP BY ALL
UNION ALL
SELECT 'SYNCED', ref, NULL, count(DISTINCT material), sum(order_qty * coalesce(price, 0)), min(due)
FROM (SELECT * FROM synced QUALIFY session_id = first_value(session_id) OVER (PARTITION BY ref ORDER BY read_at DESC, session_id DESC)) s
LEFT JOIN prices p ON p.bom_update = s.material
GROUP BY ref
"""
