"""Successive stock counts compared: what must have come in between them, against what suppliers had promised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegboard.functions import clean_material_code, fround, utc_date
from pegboard.sources.tables import Tables

VARIANCE_COLUMNS = [
    "upload_batch_id", "bom_update", "counted_qty", "previous_qty", "consumed_qty", "promised_qty", "implied_receipts", "gap",
]


def stock_count_variance(t: Tables) -> DataFrame:
    """Per count and material: stock now and at the count before, what was issued and promised in between, and the gap.

    Every issuance and purchase line is dealt to the count that ends its period; only the list of counts is broadcast. The
    issued quantity is cumulative, so a period consumes what the key's latest known quantity rose by.
    """
    code = clean_material_code("bom_update")
    rows = t.stock_counts.withColumn("bom_update", clean_material_code("raw_bom_update"))
    order = Window.orderBy("last", "upload_batch_id")
    # One row per count.
    counts = t.stock_counts.groupBy("upload_batch_id").agg(F.max("uploaded_at").alias("last")).select(
        "upload_batch_id", F.row_number().over(order).alias("number"), utc_date("last").alias("day"))
    days = F.broadcast(counts.agg(F.array_sort(F.collect_list("day")).alias("days")))
    period = lambda day: F.when(day.isNotNull(), F.size(F.filter("days", lambda d: d < day)) + 1)

    counted = rows.where("bom_update <> ''").groupBy("upload_batch_id", "bom_update").agg(
        F.coalesce(F.sum("raw_qty"), F.lit(0.0)).alias("qty")).join(F.broadcast(counts), "upload_batch_id")
    none = F.lit(0.0)
    stocks = counted.select("number", "bom_update", F.col("qty").alias("counted_qty"), none.alias("previous_qty")).unionByName(
        counted.select(F.col("number") + 1, "bom_update", none, "qty").toDF("number", "bom_update", "counted_qty", "previous_qty"))
    stocks = stocks.groupBy("number", "bom_update").agg(F.sum("counted_qty").alias("counted_qty"), F.sum("previous_qty").alias("previous_qty"))

    key = Window.partitionBy("issuance_id", "bom_update").orderBy("number")
    known = (
        t.issuance.withColumn("bom_update", code).crossJoin(days).withColumn("number", period(F.col("snapshot_date")))
        .groupBy("issuance_id", "bom_update", "number").agg(F.max(F.struct("synced_at", "sync_batch_id", "cumulative_issuance_qty")).alias("latest"))
        .withColumn("total", F.coalesce(F.max("latest").over(key)["cumulative_issuance_qty"], none))
    )
    consumed = known.withColumn("rise", F.col("total") - F.coalesce(F.lag("total").over(key), none)).groupBy("number", "bom_update").agg(
        fround(F.sum("rise"), 4).alias("consumed_qty"))
    promised = (
        t.po_lines.where("is_active AND status <> 'CANCELLED'").crossJoin(days)
        .withColumn("number", period(F.coalesce("agreed_delivery_date", "final_requested_delivery_date")))
        .groupBy("number", code.alias("bom_update")).agg(F.sum(F.coalesce("confirmed_qty", "order_qty")).alias("promised_qty"))
    )
    zero = lambda c: F.coalesce(c, none)
    return (
        stocks.where("number > 1").join(F.broadcast(counts), "number").join(consumed, ["number", "bom_update"], "left")
        .join(promised, ["number", "bom_update"], "left").withColumns({c: zero(c) for c in ("consumed_qty", "promised_qty")})
        .withColumn("implied_receipts", F.col("counted_qty") - F.col("previous_qty") + F.col("consumed_qty"))
        .withColumn("gap", F.col("implied_receipts") - F.col("promised_qty")).select(*VARIANCE_COLUMNS)
    )


STOCK_COUNT_VARIANCE_QUERY_SQL = """
WITH c AS (
  SELECT upload_batch_id, row_number() OVER (ORDER BY max(uploaded_at), upload_batch_id) AS n, CAST(max(uploaded_at) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM stock_counts GROUP BY upload_batch_id),
q AS (
  SELECT n, trim(replace(raw_bom_update, chr(13), ''), ' ') AS code, coalesce(sum(raw_qty), 0) AS qty
  FROM stock_counts JOIN c USING (upload_batch_id) WHERE trim(replace(raw_bom_update, chr(13), ''), ' ') <> '' GROUP BY ALL),
k AS (SELECT c.n, c.upload_batch_id, p.day AS start_day, c.day AS end_day FROM c JOIN c p ON p.n = c.n - 1),
i AS (
  SELECT k.n, x.side, j.issuance_id, trim(replace(j.bom_update, chr(13), ''), ' ') AS code,
         arg_max(coalesce(j.cumulative_issuance_qty, 0), (j.synced_at, j.sync_batch_id, coalesce(j.cumulative_issuance_qty, -1e300))) AS qty
  FROM k CROSS JOIN (VALUES (-1), (1)) x(side) JOIN issuance j ON j.snapshot_date <= CASE x.side WHEN 1 THEN k.end_day ELSE k.start_day END
  GROUP BY ALL),
u AS (SELECT n, code, round(sum(side * qty), 4) AS qty FROM i GROUP BY ALL),
p AS (
  SELECT k.n, trim(replace(l.bom_update, chr(13), ''), ' ') AS code, sum(coalesce(l.confirmed_qty, l.order_qty)) AS qty
  FROM k JOIN po_lines l ON coalesce(l.agreed_delivery_date, l.final_requested_delivery_date) > k.start_day
                        AND coalesce(l.agreed_delivery_date, l.final_requested_delivery_date) <= k.end_day
  WHERE l.is_active AND l.status <> 'CANCELLED' GROUP BY ALL),
r AS (
  SELECT k.n, k.upload_batch_id, m.code, coalesce(a.qty, 0) AS counted, coalesce(b.qty, 0) AS previous, coalesce(u.qty, 0) AS consumed, coalesce(p.qty, 0) AS promised
  FROM k JOIN (SELECT n, code FROM q UNION SELECT n + 1, code FROM q) m ON m.n = k.n
  LEFT JOIN q a ON a.n = k.n AND a.code = m.code LEFT JOIN q b ON b.n = k.n - 1 AND b.code = m.code
  LEFT JOIN u ON u.n = k.n AND u.code = m.code LEFT JOIN p ON p.n = k.n AND p.code = m.code)
SELECT upload_batch_id, code AS bom_update, counted AS counted_qty, previous AS previous_qty, consumed AS consumed_qty, promised AS promised_qty,
       counted - previous + consumed AS implied_receipts, counted - previous + consumed - promised AS gap
FROM r
"""
