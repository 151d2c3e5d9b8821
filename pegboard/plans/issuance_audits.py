"""Checks on issued material: booked on the right customer order, and seen once by demand planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegboard.functions import clean_material_code
from pegboard.operators.dedup import keep_first
from pegboard.plans.demand import DEMAND_STEPS, issued_state
from pegboard.plans.sqltext import chain
from pegboard.plans.uploads import BOM_DEDUP_REPAIR_SQL, repair_order
from pegboard.sources.tables import Tables

# Issue beyond the requirement by more than this share is taken for a wrong booking.
EXCESS_SHARE = 0.5
# Quantities this close count as equal.
SAME_QTY = 0.01


def full_requirement(t: Tables) -> DataFrame:
    """What each customer order requires of each material in full, whatever its orders' states.

    One version counts per production order and one active line per order and material.
    """
    orders = keep_first(t.prod_orders.where("valid_to_ts IS NULL"), ["production_order_id"], [
        F.col("valid_from_ts").desc(), F.col("updated_at").desc(), F.col("finished_goods_order_qty").desc()])
    active = t.order_boms.where("valid_to_ts IS NULL")
    lines = keep_first(active, ["production_order_id", "bom_update"], repair_order(active))
    needed = F.col("finished_goods_order_qty") * F.col("bom_consumption") * (1 + F.coalesce("bom_tolerance", F.lit(0.0)))
    return (
        lines.join(orders.select("production_order_id", "vpo", "finished_goods_order_qty"), "production_order_id")
        .groupBy(clean_material_code("bom_update").alias("bom_update"), "vpo").agg(F.sum(needed).alias("required_qty"))
    )


def issuance_attribution(t: Tables) -> DataFrame:
    """Issued quantity per material and customer order against the full requirement, with a flag for likely wrong bookings."""
    issued = issued_state(t).groupBy(clean_material_code("bom_update").alias("bom_update"), "vpo").agg(
        F.sum(F.coalesce("cumulative_issuance_qty", F.lit(0.0))).alias("issued_qty"))
    required = F.coalesce("required_qty", F.lit(0.0))
    flag = (
        F.when(F.col("issued_qty") == 0, "ZERO_ISSUED")
        .when(F.col("required_qty") == 0, "NOT_REQUIRED")
        .when(F.col("excess_qty") > EXCESS_SHARE * F.col("required_qty"), "OVER_ISSUED")
        .when(F.col("excess_qty") > 0, "SLIGHT_EXCESS").otherwise("OK")
    )
    return (
        issued.join(full_requirement(t), ["bom_update", "vpo"], "left").withColumn("required_qty", required)
        .withColumn("excess_qty", F.col("issued_qty") - F.col("required_qty")).withColumn("flag", flag)
        .select("bom_update", "vpo", "issued_qty", "required_qty", "excess_qty", "flag")
    )


ISSUANCE_ATTRIBUTION_QUERY_SQL = chain(*DEMAND_STEPS, ("bom_dedup_repair", BOM_DEDUP_REPAIR_SQL), final="""
SELECT bom_update, vpo, issued_qty, required_qty, issued_qty - required_qty AS excess_qty,
       CASE WHEN issued_qty = 0 THEN 'ZERO_ISSUED' WHEN required_qty = 0 THEN 'NOT_REQUIRED'
            WHEN issued_qty - required_qty > 0.5 * required_qty THEN 'OVER_ISSUED'
            WHEN issued_qty > required_qty THEN 'SLIGHT_EXCESS' ELSE 'OK' END AS flag
FROM (
  SELECT i.bom_update, i.vpo, i.issued_qty, coalesce(r.required_qty, 0) AS required_qty
  FROM (SELECT trim(replace(bom_update, chr(13), ''), ' ') AS bom_update, vpo, sum(coalesce(cumulative_issuance_qty, 0)) AS issued_qty
        FROM issued_state GROUP BY ALL) i
  LEFT JOIN (
    SELECT trim(replace(l.bom_update, chr(13), ''), ' ') AS bom_update, o.vpo,
           sum(o.finished_goods_order_qty * l.bom_consumption * (1 + coalesce(l.bom_tolerance, 0))) AS required_qty
    FROM (SELECT * FROM prod_orders WHERE valid_to_ts IS NULL
          QUALIFY row_number() OVER (PARTITION BY production_order_id
                                     ORDER BY valid_from_ts DESC, updated_at DESC, finished_goods_order_qty DESC) = 1) o
    JOIN (SELECT * FROM order_boms WHERE valid_to_ts IS NULL
          QUALIFY row_number() OVER (PARTITION BY production_order_id, bom_update
                                     ORDER BY valid_from_ts DESC, updated_at DESC, bom_order_list_final_id DESC) = 1) l
      ON l.production_order_id = o.production_order_id
    GROUP BY ALL) r
  ON i.bom_update = r.bom_update AND i.vpo = r.vpo)
""")


def issuance_consistency(t: Tables, demand: DataFrame) -> DataFrame:
    """Issued quantity per needed material: what reaches demand rows, what misses them, and what they deduct in all."""
    issued = issued_state(t).select("bom_update", "vpo", F.coalesce("cumulative_issuance_qty", F.lit(0.0)).alias("qty"))
    pairs = demand.select("bom_update", "vpo", F.lit(True).alias("reached")).distinct()
    customers = demand.select("vpo", F.lit(True).alias("known")).distinct()
    part = lambda condition: F.sum(F.when(condition, F.col("qty")).otherwise(0.0))
    sums = issued.join(pairs, ["bom_update", "vpo"], "left").join(customers, "vpo", "left").groupBy("bom_update").agg(
        F.sum("qty").alias("issued_qty"), part(F.col("reached")).alias("reached_qty"),
        part(F.col("reached").isNull() & F.col("known")).alias("missed_qty"), part(F.col("known").isNull()).alias("closed_qty"))
    counted = demand.groupBy("bom_update").agg(
        F.coalesce(F.sum(F.when(F.col("has_issuance_data"), F.col("issued_qty"))), F.lit(0.0)).alias("counted_qty"))
    same = F.abs(F.col("counted_qty") - F.col("issued_qty")) <= SAME_QTY
    return sums.join(counted, "bom_update").where("issued_qty > 0").select(
        "bom_update", "issued_qty", "reached_qty", "missed_qty", "closed_qty", "counted_qty", F.when(same, "MATCH").otherwise("MISMATCH").alias("status"))


ISSUANCE_CONSISTENCY_QUERY_SQL = chain(*DEMAND_STEPS, final="""
SELECT *, CASE WHEN abs(counted_qty - issued_qty) <= 0.01 THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM (
  SELECT bom_update, sum(qty) AS issued_qty, sum(CASE WHEN hit THEN qty ELSE 0 END) AS reached_qty,
         sum(CASE WHEN NOT hit AND live THEN qty ELSE 0 END) AS missed_qty, sum(CASE WHEN NOT live THEN qty ELSE 0 END) AS closed_qty,
         (SELECT coalesce(sum(d.issued_qty), 0) FROM demand_lines d WHERE d.bom_update = i.bom_update AND d.has_issuance_data) AS counted_qty
  FROM (SELECT s.bom_update, coalesce(s.cumulative_issuance_qty, 0) AS qty,
               EXISTS (SELECT 1 FROM demand_lines d WHERE d.bom_update = s.bom_update AND d.vpo = s.vpo) AS hit,
               EXISTS (SELECT 1 FROM demand_lines d WHERE d.vpo = s.vpo) AS live
        FROM issued_state s) i
  WHERE bom_update IN (SELECT bom_update FROM demand_lines)
  GROUP BY bom_update)
WHERE issued_qty > 0
""")
