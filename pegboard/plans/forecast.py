"""What changed in demand, when materials run out, and which purchase lines no longer fit the demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pegboard.functions import clean_material_code
from pegboard.operators.dedup import keep_first
from pegboard.plans.balance import BALANCE_STEPS, BalanceRun
from pegboard.plans.demand import OPEN_STATES
from pegboard.plans.sqltext import chain
from pegboard.sources.tables import Tables

# Quantities up to this size are rounding noise.
NOISE = 0.0001
DEFAULT_PERIOD = (dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))


def _needs_at(t: Tables, at: dt.datetime, mark: str) -> tuple[DataFrame, DataFrame]:
    """Orders with their quantity if open, and their lines with the need per piece, as they were valid at a time."""
    valid = (F.col("valid_from_ts") <= F.lit(at)) & (F.col("valid_to_ts").isNull() | (F.col("valid_to_ts") > F.lit(at)))
    newest = [F.col("valid_from_ts").desc(), F.col("updated_at").desc()]
    orders = keep_first(t.prod_orders.where(valid), ["production_order_id"], [*newest, F.desc("finished_goods_order_qty"), F.desc("data_state")])
    per_piece = F.col("bom_consumption") * (1 + F.coalesce("bom_tolerance", F.lit(0.0)))
    lines = t.order_boms.where(valid).withColumns({"bom_update": clean_material_code("bom_update"), f"r{mark}": per_piece})
    return (
        orders.where(F.col("data_state").isin(*OPEN_STATES)).select("production_order_id", F.col("finished_goods_order_qty").alias(f"q{mark}")),
        keep_first(lines, ["production_order_id", "bom_update"], [*newest, F.desc(f"r{mark}")]).select("production_order_id", "bom_update", f"r{mark}"),
    )


def demand_change(t: Tables, before: dt.datetime = DEFAULT_PERIOD[0], after: dt.datetime = DEFAULT_PERIOD[1]) -> DataFrame:
    """Change of each material's demand between two times, split into its causes.

    Orders that came or went, changed order quantities and changed bills of material add up to the whole change.
    """
    (orders0, lines0), (orders1, lines1) = _needs_at(t, before, "0"), _needs_at(t, after, "1")
    both = (
        lines0.join(lines1, ["production_order_id", "bom_update"], "full").join(orders0, "production_order_id", "left")
        .join(orders1, "production_order_id", "left").where("(q0 IS NOT NULL AND r0 IS NOT NULL) OR (q1 IS NOT NULL AND r1 IS NOT NULL)")
        .withColumns({"r0": F.coalesce("r0", F.lit(0.0)), "r1": F.coalesce("r1", F.lit(0.0))})
    )
    total = lambda condition, value: F.coalesce(F.sum(F.when(F.expr(condition), F.expr(value))), F.lit(0.0))
    return both.groupBy("bom_update").agg(
        total("q0 IS NOT NULL", "q0 * r0").alias("before_qty"), total("q1 IS NOT NULL", "q1 * r1").alias("after_qty"),
        total("q0 IS NULL", "q1 * r1").alias("added_qty"), total("q1 IS NULL", "-q0 * r0").alias("removed_qty"),
        total("q0 IS NOT NULL AND q1 IS NOT NULL", "(q1 - q0) * r0").alias("quantity_effect"),
        total("q0 IS NOT NULL AND q1 IS NOT NULL", "q1 * (r1 - r0)").alias("bom_effect"))


DEMAND_CHANGE_QUERY_SQL = """
WITH t AS (SELECT * FROM (VALUES (0, TIMESTAMPTZ '2026-01-01 00:00:00+00'), (1, TIMESTAMPTZ '2026-07-01 00:00:00+00')) v(k, ts)),
o AS (
  SELECT k, production_order_id, finished_goods_order_qty AS q, data_state IN ('RELEASED', 'PARTIALLY_RELEASED', 'PROCESSING') AS open
  FROM t JOIN prod_orders ON valid_from_ts <= ts AND (valid_to_ts IS NULL OR valid_to_ts > ts)
  QUALIFY row_number() OVER (PARTITION BY k, production_order_id
                             ORDER BY valid_from_ts DESC, updated_at DESC, finished_goods_order_qty DESC, data_state DESC) = 1),
l AS (
  SELECT k, production_order_id, trim(replace(bom_update, chr(13), ''), ' ') AS code, bom_consumption * (1 + coalesce(bom_tolerance, 0)) AS r
  FROM t JOIN order_boms ON valid_from_ts <= ts AND (valid_to_ts IS NULL OR valid_to_ts > ts)
  QUALIFY row_number() OVER (PARTITION BY k, production_order_id, code ORDER BY valid_from_ts DESC, updated_at DESC, r DESC) = 1),
p AS (
  SELECT x.code, o0.q AS q0, o1.q AS q1, coalesce(l0.r, 0) AS r0, coalesce(l1.r, 0) AS r1
  FROM (SELECT DISTINCT production_order_id, code FROM l JOIN o USING (k, production_order_id) WHERE open) x
  LEFT JOIN o o0 ON o0.k = 0 AND o0.open AND o0.production_order_id = x.production_order_id
  LEFT JOIN o o1 ON o1.k = 1 AND o1.open AND o1.production_order_id = x.production_order_id
  LEFT JOIN l l0 ON l0.k = 0 AND l0.production_order_id = x.production_order_id AND l0.code = x.code
  LEFT JOIN l l1 ON l1.k = 1 AND l1.production_order_id = x.production_order_id AND l1.code = x.code)
SELECT code AS bom_update, coalesce(sum(q0 * r0), 0) AS before_qty, coalesce(sum(q1 * r1), 0) AS after_qty,
       coalesce(sum(q1 * r1) FILTER (WHERE q0 IS NULL), 0) AS added_qty, coalesce(-sum(q0 * r0) FILTER (WHERE q1 IS NULL), 0) AS removed_qty,
       coalesce(sum((q1 - q0) * r0), 0) AS quantity_effect, coalesce(sum(q1 * (r1 - r0)) FILTER (WHERE q0 IS NOT NULL), 0) AS bom_effect
FROM p GROUP BY code
"""


def stockout_forecast(run: BalanceRun) -> DataFrame:
    """When each needed material runs out, and whether supply on order comes too late or isn't enough.

    Demand and supply are summed per day before the balance runs over the days, so a material with very many rows costs no
    more than one with few.
    """
    code = clean_material_code("bom_update").alias("bom_update")
    due = F.coalesce("requested_delivery_date", F.lit(run.as_of)).alias("day")
    none = F.lit(0.0)
    demand = run.demand.where("fulfillment_mode = 'PUBLIC' AND gross_demand_qty > 0").select(
        code, due, F.col("gross_demand_qty").alias("demand"), none.alias("stock"), none.alias("ordered"))
    of = lambda source: F.when(F.col("source_type") == source, F.col("qty_available")).otherwise(none)
    supply = run.supply.where("qty_available > 0").select(
        code, F.when(F.col("source_type") == "PO", F.col("supply_date")).alias("day"), none.alias("demand"), of("STOCK").alias("stock"), of("PO").alias("ordered"))
    sums = [F.sum(c).alias(c) for c in ("demand", "stock", "ordered")]
    # Stock has no day and comes first.
    days = demand.unionByName(supply).groupBy("bom_update", "day").agg(*sums)
    so_far = Window.partitionBy("bom_update").orderBy(F.asc_nulls_first("day"))
    balance = F.when(F.col("demand") > 0, F.sum(F.col("stock") + F.col("ordered") - F.col("demand")).over(so_far))
    final = F.col("stock_qty") + F.col("ordered_qty") - F.col("demand_qty")
    return (
        days.withColumn("balance", balance).groupBy("bom_update").agg(
            F.sum("stock").alias("stock_qty"), F.sum("ordered").alias("ordered_qty"), F.sum("demand").alias("demand_qty"),
            F.min(F.when(F.col("balance") < -NOISE, F.col("day"))).alias("stockout_date"), F.min("balance").alias("lowest_balance"))
        .where("demand_qty > 0").withColumn("final_balance", final)
        .withColumn("state", F.when(F.col("final_balance") < -NOISE, "SHORT").when(F.col("stockout_date").isNotNull(), "LATE").otherwise("OK"))
    )


STOCKOUT_FORECAST_QUERY_SQL = chain(*BALANCE_STEPS, final="""
WITH d AS (
  SELECT trim(replace(bom_update, chr(13), ''), ' ') AS code, coalesce(requested_delivery_date, DATE '2026-12-31') AS day, sum(gross_demand_qty) AS qty
  FROM demand_lines WHERE fulfillment_mode = 'PUBLIC' AND gross_demand_qty > 0 GROUP BY ALL),
s AS (SELECT trim(replace(bom_update, chr(13), ''), ' ') AS code, source_type, supply_date, qty_available AS qty FROM supply_stack WHERE qty_available > 0),
b AS (
  SELECT d.code, d.day, d.qty,
         (SELECT coalesce(sum(s.qty), 0) FROM s WHERE s.code = d.code AND (s.source_type = 'STOCK' OR s.supply_date <= d.day))
         - sum(d.qty) OVER (PARTITION BY d.code ORDER BY d.day) AS balance
  FROM d),
m AS (
  SELECT code, sum(qty) AS demand_qty, min(day) FILTER (WHERE balance < -0.0001) AS stockout_date, min(balance) AS lowest_balance,
         (SELECT coalesce(sum(qty), 0) FROM s WHERE s.code = b.code AND source_type = 'STOCK') AS stock_qty,
         (SELECT coalesce(sum(qty), 0) FROM s WHERE s.code = b.code AND source_type = 'PO') AS ordered_qty
  FROM b GROUP BY code)
SELECT code AS bom_update, stock_qty, ordered_qty, demand_qty, stockout_date, lowest_balance, stock_qty + ordered_qty - demand_qty AS final_balance,
       CASE WHEN stock_qty + ordered_qty - demand_qty < -0.0001 THEN 'SHORT' WHEN stockout_date IS NOT NULL THEN 'LATE' ELSE 'OK' END AS state
FROM m
""")


def supply_exceptions(run: BalanceRun) -> DataFrame:
    """Open purchase lines with what they are pegged to, and what the purchaser should do about them."""
    lines = run.t.po_lines.where("status <> 'ARRIVED'").select("po_line_id", "supplier_id", "bom_update")
    open_lines = run.supply.where("source_type = 'PO' AND qty_available > 0").select(
        F.col("unified_id").alias("po_line_id"), "qty_available", "supply_date").join(lines, "po_line_id")
    needed = run.demand.groupBy("demand_id").agg(F.min("requested_delivery_date").alias("due"))
    pegs = run.pegs.where(F.col("allocated_qty") > NOISE).join(needed, "demand_id", "left").groupBy(
        F.col("supply_source_id").alias("po_line_id")).agg(F.sum("allocated_qty").alias("pegged"), F.min("due").alias("need_date"))
    surplus = F.col("qty_available") - F.col("pegged_qty")
    action = (
        F.when(F.col("pegged").isNull(), "CANCEL").when(F.col("slack_days") < 0, "EXPEDITE")
        .when(F.col("surplus_qty") > 0, "REDUCE").otherwise("KEEP")
    )
    return (
        open_lines.join(pegs, "po_line_id", "left").withColumn("pegged_qty", F.coalesce("pegged", F.lit(0.0)))
        .withColumns({"surplus_qty": F.when(surplus > NOISE, surplus).otherwise(0.0), "slack_days": F.date_diff("need_date", "supply_date")})
        .withColumn("action", action)
        .select("po_line_id", "supplier_id", "bom_update", "qty_available", "supply_date", "pegged_qty", "surplus_qty", "need_date", "slack_days", "action")
    )


SUPPLY_EXCEPTIONS_QUERY_SQL = chain(*BALANCE_STEPS, final="""
SELECT *, CASE WHEN pegged_qty = 0 THEN 'CANCEL' WHEN slack_days < 0 THEN 'EXPEDITE' WHEN surplus_qty > 0 THEN 'REDUCE' ELSE 'KEEP' END AS action
FROM (
  SELECT l.po_line_id, l.supplier_id, l.bom_update, s.qty_available, s.supply_date, coalesce(p.qty, 0) AS pegged_qty,
         CASE WHEN s.qty_available - coalesce(p.qty, 0) > 0.0001 THEN s.qty_available - coalesce(p.qty, 0) ELSE 0 END AS surplus_qty,
         p.need_date, date_diff('day', s.supply_date, p.need_date) AS slack_days
  FROM supply_stack s JOIN po_lines l ON l.po_line_id = s.unified_id
  LEFT JOIN (SELECT supply_source_id, sum(allocated_qty) AS qty,
                    min((SELECT min(requested_delivery_date) FROM demand_lines d WHERE d.demand_id = f.demand_id)) AS need_date
             FROM fifo_pegging f WHERE allocated_qty > 0.0001 GROUP BY supply_source_id) p ON p.supply_source_id = s.unified_id
  WHERE s.source_type = 'PO' AND s.qty_available > 0 AND l.status <> 'ARRIVED')
""")
