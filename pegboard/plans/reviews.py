"""Reviews that planners and buyers go through: tolerances, pack rounding, issued material, progress and waiting queues."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegboard.operators.dedup import keep_first
from pegboard.plans.balance import BALANCE_STEPS, BalanceRun
from pegboard.plans.demand import DEMAND_STEPS, OPEN_STATES
from pegboard.plans.masters import MASTER_STEPS, supplier_capacity
from pegboard.plans.procure import PROCURE_STEPS, SourcingRun, sourcing_rows
from pegboard.plans.requisitions import DEFAULT_NOW, rule_report
from pegboard.plans.sqltext import chain
from pegboard.sources.tables import Tables

# Tolerance that purchasing works with instead of each line's own.
FIXED_TOLERANCE = 0.1
# Quantities may exceed the order by this factor.
CAP = 1.1
# Reported quantities that differ from the sheet by more than these shares of it need a look.
WARNING_SHARE, CAUTION_SHARE = 0.2, 0.1
# Hours after which something that waits ages, and after which it is stale.
AGING_HOURS, STALE_HOURS = 2, 12
SAME_QTY = 0.001


def tolerance_deviators(demand: DataFrame, top: int = 30, least: float = 1.0) -> DataFrame:
    """The materials and tolerances whose demand differs most from what a fixed 10 % tolerance gives."""
    base = F.greatest(F.lit(0.0), F.col("finished_goods_order_qty") - F.coalesce("completion_qty", F.lit(0.0))) * F.col("bom_consumption")
    sums = demand.where("bom_tolerance IS NOT NULL").groupBy("bom_update", "bom_tolerance").agg(
        F.count("*").alias("n_lines"), F.sum(base * (1 + F.col("bom_tolerance"))).alias("own_qty"), F.sum(base * (1 + FIXED_TOLERANCE)).alias("fixed_qty"))
    delta = F.col("own_qty") - F.col("fixed_qty")
    return (
        sums.withColumn("delta", delta).where(F.abs("delta") > least)
        .withColumn("delta_pct", F.when(F.col("fixed_qty") != 0, 100 * F.abs("delta") / F.col("fixed_qty")))
        .orderBy(F.desc(F.abs("delta")), "bom_update", "bom_tolerance").limit(top)
    )


TOLERANCE_DEVIATORS_QUERY_SQL = chain(*DEMAND_STEPS, final="""
SELECT bom_update, bom_tolerance, count(*) AS n_lines, sum(q * (1 + bom_tolerance)) AS own_qty, sum(q * 1.1::DOUBLE) AS fixed_qty,
       sum(q * (1 + bom_tolerance)) - sum(q * 1.1::DOUBLE) AS delta,
       100 * abs(sum(q * (1 + bom_tolerance)) - sum(q * 1.1::DOUBLE)) / nullif(sum(q * 1.1::DOUBLE), 0) AS delta_pct
FROM (SELECT *, greatest(0, finished_goods_order_qty - coalesce(completion_qty, 0)) * bom_consumption AS q FROM demand_lines WHERE bom_tolerance IS NOT NULL)
GROUP BY bom_update, bom_tolerance HAVING abs(sum(q * (1 + bom_tolerance)) - sum(q * 1.1::DOUBLE)) > 1
ORDER BY abs(delta) DESC, bom_update, bom_tolerance LIMIT 30
""")


def pack_savings(run: BalanceRun) -> DataFrame:
    """Pieces saved by ordering each material once in full packs, for materials that one and that several shortages need.

    The pack is that of the cheapest supplier; without one, pieces are ordered singly.
    """
    offer = F.struct("unit_price", F.col("lead_time_days").isNull().alias("no_lead"), "lead_time_days", "supplier_id", "spq")
    packs = supplier_capacity(run.t).where("unit_price > 0").groupBy("bom_update").agg(F.min(offer)["spq"].alias("spq"))
    pack = F.when(F.col("spq") > 1, F.col("spq")).otherwise(1.0)
    full = lambda q: F.ceil(q / F.col("pack")) * F.col("pack")
    materials = run.shortages.join(packs, "bom_update", "left").withColumn("pack", pack).groupBy("bom_update", "pack").agg(
        F.count("*").alias("n"), F.sum(full(F.col("net_shortage_qty"))).alias("singly"), F.sum("net_shortage_qty").alias("total"))
    kind = F.when(F.col("n") > 1, "SEVERAL").otherwise("ONE").alias("shortages")
    sums = materials.withColumn("together", full(F.col("total"))).groupBy(kind).agg(
        F.count("*").alias("n_materials"), F.sum("singly").cast("double").alias("ordered_singly"), F.sum("together").cast("double").alias("ordered_together"))
    saved = F.col("ordered_singly") - F.col("ordered_together")
    return sums.withColumns({"saved_qty": saved, "saved_pct": F.when(F.col("ordered_singly") != 0, 100 * saved / F.col("ordered_singly"))})


PACK_SAVINGS_QUERY_SQL = chain(*BALANCE_STEPS, *MASTER_STEPS, final="""
SELECT *, ordered_singly - ordered_together AS saved_qty, 100 * (ordered_singly - ordered_together) / nullif(ordered_singly, 0) AS saved_pct
FROM (
  SELECT CASE WHEN n > 1 THEN 'SEVERAL' ELSE 'ONE' END AS shortages, count(*) AS n_materials,
         CAST(sum(singly) AS DOUBLE) AS ordered_singly, CAST(sum(ceil(total / pack) * pack) AS DOUBLE) AS ordered_together
  FROM (
    SELECT s.bom_update, pack, count(*) AS n, sum(ceil(net_shortage_qty / pack) * pack) AS singly, sum(net_shortage_qty) AS total
    FROM (SELECT r.*, CASE WHEN p.spq > 1 THEN p.spq ELSE 1 END AS pack FROM shortage_rows r
          LEFT JOIN (SELECT bom_update, spq FROM supplier_capacity WHERE unit_price > 0
                     QUALIFY row_number() OVER (PARTITION BY bom_update ORDER BY unit_price, lead_time_days NULLS LAST, supplier_id, spq NULLS FIRST) = 1) p
            ON p.bom_update = r.bom_update) s
    GROUP BY ALL)
  GROUP BY ALL)
""")


def sourcing_feed_audit(sourcing: SourcingRun) -> DataFrame:
    """Whether the aggregated sourcing feed agrees with the shortages it is made of; one row per check.

    It must have one row per material, hold every short material with the exact total, keep public and order-specific
    shortages apart, and agree with the shortage worked out from stock and orders.
    """
    feed = sourcing.feed.select("bom_update", "net_shortage", "mixed_mode", "mismatch_status")
    direct = sourcing_rows(sourcing.run).groupBy("bom_update").agg(F.sum(F.floor("net_shortage_qty")).cast("double").alias("direct"))
    both = direct.join(feed, "bom_update", "left")
    return rule_report({
        "ONE_ROW_PER_MATERIAL": (feed.groupBy("bom_update").agg(F.count("*").alias("n")), F.col("n") > 1),
        "MATERIAL_MISSING": (both, F.col("net_shortage").isNull()),
        "TOTAL_DIFFERS": (both, F.abs(F.col("net_shortage") - F.col("direct")) > SAME_QTY),
        "MIXED_MODE": (feed, F.col("mixed_mode")),
        "TRUTH_MISMATCH": (feed, F.col("mismatch_status") == "MISMATCH"),
    })


SOURCING_FEED_AUDIT_QUERY_SQL = chain(*PROCURE_STEPS, final="""
SELECT *, CASE WHEN violations > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (
  SELECT 'ONE_ROW_PER_MATERIAL' AS check_name, count(DISTINCT bom_update) AS checked, 0 AS violations FROM sourcing_rows
  UNION ALL SELECT 'MATERIAL_MISSING', count(DISTINCT bom_update), 0 FROM sourcing_rows
  UNION ALL SELECT 'TOTAL_DIFFERS', count(DISTINCT bom_update), 0 FROM sourcing_rows
  UNION ALL SELECT 'MIXED_MODE', count(*), count(*) FILTER (WHERE n > 1) FROM (SELECT count(DISTINCT fulfillment_mode) AS n FROM sourcing_rows GROUP BY bom_update)
  UNION ALL SELECT 'TRUTH_MISMATCH', count(*), count(*) FILTER (WHERE abs(s.q - coalesce(t.truth_shortage, 0)) > greatest(5, 0.05 * coalesce(t.truth_shortage, 0)))
  FROM (SELECT bom_update, sum(floor(net_shortage_qty)) AS q FROM sourcing_rows GROUP BY bom_update) s LEFT JOIN bom_shortage_truth t USING (bom_update))
""")


def issuance_reach(t: Tables, demand: DataFrame) -> DataFrame:
    """What each warehouse source has issued, what of it is old, and the demand that it misses although it issues the material."""
    last = t.issuance.groupBy("source_id").agg(F.max_by("sync_batch_id", F.struct("synced_at", "sync_batch_id")).alias("newest"))
    sources = t.issuance.join(F.broadcast(last), "source_id").groupBy("source_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("bom_update").alias("n_materials"), F.count_distinct("vpo").alias("n_vpos"),
        F.min("snapshot_date").alias("first_snapshot"), F.max("snapshot_date").alias("last_snapshot"),
        F.count_if(F.col("sync_batch_id") != F.col("newest")).alias("older_rows"))
    missed = demand.where("NOT has_issuance_data").groupBy("bom_update", "vpo").agg(F.sum("gross_demand_qty").alias("qty"))
    reach = missed.join(t.issuance.select("source_id", "bom_update").distinct(), "bom_update").groupBy("source_id").agg(
        F.count("*").alias("missed_pairs"), F.sum("qty").alias("missed_demand"))
    return sources.join(reach, "source_id", "left").na.fill(0, ["missed_pairs", "missed_demand"])


ISSUANCE_REACH_QUERY_SQL = chain(*DEMAND_STEPS, final="""
SELECT source_id, count(*) AS n_rows, count(DISTINCT bom_update) AS n_materials, count(DISTINCT vpo) AS n_vpos,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot, count(*) FILTER (WHERE sync_batch_id <> newest) AS older_rows,
       (SELECT count(*) FROM (SELECT DISTINCT d.bom_update, d.vpo FROM demand_lines d WHERE NOT d.has_issuance_data
        AND d.bom_update IN (SELECT x.bom_update FROM issuance x WHERE x.source_id = i.source_id))) AS missed_pairs,
       (SELECT coalesce(sum(d.gross_demand_qty), 0) FROM demand_lines d WHERE NOT d.has_issuance_data
        AND d.bom_update IN (SELECT x.bom_update FROM issuance x WHERE x.source_id = i.source_id)) AS missed_demand
FROM (SELECT *, first_value(sync_batch_id) OVER (PARTITION BY source_id ORDER BY synced_at DESC, sync_batch_id DESC) AS newest FROM issuance) i
GROUP BY source_id
""")


def progress_review(t: Tables) -> DataFrame:
    """Progress of open orders as planners and the customer-service sheet report it, with what needs a look.

    A planner's pending report overrides the sheet. ``flag`` tells whether the quantity is above the cap, below what is on record
    already, or valid; ``delta_level`` how far the override departs from the sheet.
    """
    orders = keep_first(t.prod_orders.where("valid_to_ts IS NULL"), ["production_order_id"], [
        F.col("valid_from_ts").desc(), F.col("updated_at").desc(), F.col("finished_goods_order_qty").desc()])
    reports = t.status_logs.where("validation_status = 'PENDING' AND source = 'MANUAL' AND new_cumulative_qty IS NOT NULL")
    override = reports.groupBy("production_order_id").agg(F.max(F.struct("log_id", "new_cumulative_qty"))["new_cumulative_qty"].alias("override_qty"))
    listed = t.external_status.where("actual_qty IS NOT NULL").groupBy(F.trim("id_ref").alias("production_order_id")).agg(
        F.max(F.struct("feed_row_id", "actual_qty"))["actual_qty"].alias("sheet_qty"))
    result, ordered, done = F.col("result_qty"), F.col("finished_goods_order_qty"), F.coalesce("completion_qty", F.lit(0.0))
    delta, sheet = F.abs(F.col("delta")), F.abs("sheet_qty")
    return (
        orders.where(F.col("data_state").isin(*OPEN_STATES)).join(override, "production_order_id", "left").join(listed, "production_order_id", "left")
        .withColumns({"result_qty": F.coalesce("override_qty", "sheet_qty"), "delta": F.col("override_qty") - F.col("sheet_qty")})
        .where("result_qty IS NOT NULL").select(
            "production_order_id", ordered.alias("order_qty"), done.alias("recorded_qty"), "override_qty", "sheet_qty", "result_qty",
            F.when(result > CAP * ordered, "OVER_CAP").when(result < done, "BACKWARD").otherwise("VALID").alias("flag"), "delta",
            F.when(delta > WARNING_SHARE * sheet, "WARNING").when(delta > CAUTION_SHARE * sheet, "CAUTION").when(delta.isNotNull(), "OK").alias("delta_level"))
    )


PROGRESS_REVIEW_QUERY_SQL = """
SELECT production_order_id, order_qty, recorded_qty, override_qty, sheet_qty, result_qty,
       CASE WHEN result_qty > 1.1 * order_qty THEN 'OVER_CAP' WHEN result_qty < recorded_qty THEN 'BACKWARD' ELSE 'VALID' END AS flag,
       override_qty - sheet_qty AS delta,
       CASE WHEN abs(override_qty - sheet_qty) > 0.2 * abs(sheet_qty) THEN 'WARNING' WHEN abs(override_qty - sheet_qty) > 0.1 * abs(sheet_qty) THEN 'CAUTION'
            WHEN override_qty - sheet_qty IS NOT NULL THEN 'OK' END AS delta_level
FROM (
  SELECT o.production_order_id, o.finished_goods_order_qty AS order_qty, coalesce(o.completion_qty, 0) AS recorded_qty, r.q AS override_qty, s.q AS sheet_qty,
         coalesce(r.q, s.q) AS result_qty
  FROM (SELECT * FROM prod_orders WHERE valid_to_ts IS NULL
        QUALIFY row_number() OVER (PARTITION BY production_order_id ORDER BY valid_from_ts DESC, updated_at DESC, finished_goods_order_qty DESC) = 1) o
  LEFT JOIN (SELECT production_order_id, arg_max(new_cumulative_qty, log_id) AS q FROM status_logs
             WHERE validation_status = 'PENDING' AND source = 'MANUAL' AND new_cumulative_qty IS NOT NULL GROUP BY ALL) r USING (production_order_id)
  LEFT JOIN (SELECT trim(id_ref) AS production_order_id, arg_max(actual_qty, feed_row_id) AS q FROM external_status WHERE actual_qty IS NOT NULL GROUP BY ALL) s
    USING (production_order_id)
  WHERE o.data_state IN ('RELEASED', 'PARTIALLY_RELEASED', 'PROCESSING'))
WHERE result_qty IS NOT NULL
"""


def queue_backlog(t: Tables, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """How much waits in each queue, by how long it has waited."""
    pending = {
        "status_logs": (t.status_logs, "logged_at", "validation_status"),
        "purchase_decisions": (t.purchase_decisions, "updated_at", "validation_status"),
        "supplier_feedback": (t.supplier_feedback, "updated_at", "feedback_status"),
    }
    hours = (F.lit(now).cast("timestamp").cast("double") - F.col("since").cast("double")) / 3600
    age = F.when(hours < AGING_HOURS, "FRESH").when(hours <= STALE_HOURS, "AGING").otherwise("STALE")
    rows = None
    for queue, (table, since, state) in pending.items():
        waiting = table.where(F.col(state) == "PENDING").select(F.lit(queue).alias("queue"), F.col(since).alias("since"))
        rows = waiting if rows is None else rows.unionByName(waiting)
    return rows.groupBy("queue", age.alias("age")).agg(F.count("*").alias("n_pending"), F.min("since").alias("oldest"))


QUEUE_BACKLOG_QUERY_SQL = """
SELECT queue, CASE WHEN hours < 2 THEN 'FRESH' WHEN hours <= 12 THEN 'AGING' ELSE 'STALE' END AS age, count(*) AS n_pending, min(since) AS oldest
FROM (SELECT *, (epoch(TIMESTAMPTZ '2026-12-31 00:00:00+00') - epoch(since)) / 3600 AS hours
      FROM (SELECT 'status_logs' AS queue, logged_at AS since FROM status_logs WHERE validation_status = 'PENDING'
            UNION ALL SELECT 'purchase_decisions', updated_at FROM purchase_decisions WHERE validation_status = 'PENDING'
            UNION ALL SELECT 'supplier_feedback', updated_at FROM supplier_feedback WHERE feedback_status = 'PENDING'))
GROUP BY ALL
"""
