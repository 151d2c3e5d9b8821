"""Material demand of open production orders.

Demand is computed two ways for every active order line:

* completion method: what is left to build times consumption and tolerance;
* issuance method: the full requirement minus what the warehouse has already
  issued to the customer order.

Material groups listed in ``issuance_groups`` use the issuance method when an
issued quantity exists; everything else uses the completion method.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegboard.functions import bq_greatest
from pegboard.operators.dedup import keep_first
from pegboard.plans.sqltext import chain
from pegboard.session import freeze
from pegboard.sources.releases import Releases
from pegboard.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 12, 31)
DEFAULT_ISSUANCE_GROUPS = ("Chì",)
# Warehouse systems that issued material is read from.
ISSUANCE_SOURCES = ("S1", "S2")
OPEN_STATES = ("RELEASED", "PARTIALLY_RELEASED", "PROCESSING")
CLOSED_STATES = ("COMPLETED", "CANCELLED")
# Orders whose due date lies further back than this are treated as dead.
DEAD_ORDER_DAYS = 60
# Material must arrive this many days before production starts.
LEAD_BEFORE_START_DAYS = 7


def issued_state(t: Tables) -> DataFrame:
    """Latest synced row per issuance key (ties: greatest sync batch)."""
    latest = keep_first(
        t.issuance,
        ["issuance_id"],
        [F.col("synced_at").desc(), F.col("sync_batch_id").desc()],
    )
    return latest.select(
        "issuance_id", "bom_update", "vpo", "source_id",
        "cumulative_issuance_qty", "snapshot_date", "synced_at",
    )


def replace_issuance(t: Tables, releases: Releases, sources: Sequence[str] = ISSUANCE_SOURCES) -> DataFrame:
    """Replace the released ``issuance`` of every source that delivered rows; return a report per source.

    Each source is a part of its own. One that delivered nothing keeps its part as it was and is reported with NO_DATA, so
    an empty export never wipes what is known. Sources that aren't listed are taken as they come.
    """
    state = freeze(issued_state(t))
    rows = {r.source_id: r.rows for r in state.groupBy("source_id").agg(F.count("*").alias("rows")).collect()}
    releases.publish({}, {("issuance", str(source)): state.where(F.col("source_id").eqNullSafe(F.lit(source))) for source in rows})
    report = [(source, rows.get(source, 0), "REPLACED" if source in rows else "NO_DATA") for source in dict.fromkeys([*sources, *rows])]
    return t.spark.createDataFrame(report, "source_id string, rows long, status string")


ISSUED_STATE_SQL = """
SELECT issuance_id, bom_update, vpo, source_id, cumulative_issuance_qty,
       snapshot_date, synced_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY issuance_id ORDER BY synced_at DESC, sync_batch_id DESC) AS rn
  FROM issuance)
WHERE rn = 1
"""


def active_orders(t: Tables) -> DataFrame:
    return t.prod_orders.filter(F.col("valid_to_ts").isNull())


def active_lines(t: Tables) -> DataFrame:
    return t.order_boms.filter(F.col("valid_to_ts").isNull())


def demand_lines(t: Tables, as_of: dt.date | None = DEFAULT_AS_OF,
                 issuance_groups: Sequence[str] = DEFAULT_ISSUANCE_GROUPS,
                 issued: DataFrame | None = None) -> DataFrame:
    """One demand row per active (order, line) pair of an open order.

    Repeated rows and every match of the material and issued-state lookups
    multiply rows, as the lookups are plain left joins. With ``as_of`` None
    the dead-order gate is left to the caller (see ``gate_dead_orders``).
    """
    gate = F.col("data_state").isin(*OPEN_STATES) & (
        F.coalesce(F.col("completion_percent"), F.lit(0.0)) < 0.99
    )
    if as_of is not None:
        gate = gate & (F.col("request_factory_finished_date") >= F.date_sub(F.lit(as_of), DEAD_ORDER_DAYS))
    orders = active_orders(t).filter(gate).select(
        "production_order_id", "vpo", "finished_goods_order_qty",
        "completion_qty", "work_in_process_start_date", "request_factory_finished_date",
    )
    lines = active_lines(t).select(
        F.col("bom_order_list_final_id").alias("demand_id"),
        "production_order_id", "bom_update", "bom_consumption",
        "bom_tolerance", "fulfillment_mode",
    )
    mats = t.materials.select("bom_update", "main_group")
    issued = issued if issued is not None else issued_state(t)
    iss = issued.select(
        "bom_update", "vpo", "issuance_id",
        F.col("cumulative_issuance_qty").alias("issued_qty"),
    )
    j = (
        lines.join(orders, "production_order_id", "inner")
        .join(mats, "bom_update", "left")
        .join(iss, ["bom_update", "vpo"], "left")
    )
    qty = F.col("finished_goods_order_qty")
    cons = F.col("bom_consumption")
    tol1 = F.lit(1.0) + F.col("bom_tolerance")
    completion_gross = (
        bq_greatest(F.lit(0.0), qty - F.coalesce(F.col("completion_qty"), F.lit(0.0)))
        * cons * tol1
    )
    issuance_gross = bq_greatest(
        F.lit(0.0), qty * cons * tol1 - F.coalesce(F.col("issued_qty"), F.lit(0.0))
    )
    use_issuance = F.coalesce(
        F.col("main_group").isin(*issuance_groups) & F.col("issued_qty").isNotNull(),
        F.lit(False),
    ) if issuance_groups else F.lit(False)
    return j.select(
        "demand_id",
        "production_order_id",
        "bom_update",
        "vpo",
        "fulfillment_mode",
        "main_group",
        F.date_sub(F.col("work_in_process_start_date"), LEAD_BEFORE_START_DAYS)
        .alias("requested_delivery_date"),
        completion_gross.alias("completion_gross"),
        issuance_gross.alias("issuance_gross"),
        F.when(use_issuance, issuance_gross).otherwise(completion_gross)
        .alias("gross_demand_qty"),
        F.col("issuance_id").isNotNull().alias("has_issuance_data"),
        F.when(use_issuance, F.lit("ISSUANCE")).otherwise(F.lit("COMPLETION"))
        .alias("calc_method_used"),
        F.col("bom_consumption"),
        F.col("bom_tolerance"),
        F.col("finished_goods_order_qty"),
        F.col("completion_qty"),
        F.col("issued_qty"),
        F.col("request_factory_finished_date"),
    )


def gate_dead_orders(demand: DataFrame, as_of: F.Column) -> DataFrame:
    """Keep demand of orders due no earlier than ``as_of`` minus the dead-order window."""
    return demand.filter(F.col("request_factory_finished_date") >= F.date_sub(as_of, DEAD_ORDER_DAYS))


DEMAND_LINES_COLUMNS = [
    "demand_id", "production_order_id", "bom_update", "vpo", "fulfillment_mode",
    "main_group", "requested_delivery_date", "completion_gross", "issuance_gross",
    "gross_demand_qty", "has_issuance_data", "calc_method_used",
]

DEMAND_LINES_SQL = """
SELECT demand_id, production_order_id, bom_update, vpo, fulfillment_mode, main_group,
       requested_delivery_date, completion_gross, issuance_gross,
       CASE WHEN use_issuance THEN issuance_gross ELSE completion_gross END AS gross_demand_qty,
       has_issuance_data,
       CASE WHEN use_issuance THEN 'ISSUANCE' ELSE 'COMPLETION' END AS calc_method_used,
       bom_consumption, bom_tolerance, finished_goods_order_qty, completion_qty, issued_qty
FROM (
  SELECT l.bom_order_list_final_id AS demand_id, p.production_order_id, l.bom_update,
         p.vpo, l.fulfillment_mode, m.main_group,
         CAST(p.work_in_process_start_date - INTERVAL 7 DAY AS DATE) AS requested_delivery_date,
         CASE WHEN p.finished_goods_order_qty - coalesce(p.completion_qty, 0) IS NULL THEN NULL
              ELSE greatest(0, p.finished_goods_order_qty - coalesce(p.completion_qty, 0)) END
           * l.bom_consumption * (1 + l.bom_tolerance) AS completion_gross,
         CASE WHEN p.finished_goods_order_qty * l.bom_consumption * (1 + l.bom_tolerance) IS NULL THEN NULL
              ELSE greatest(0, p.finished_goods_order_qty * l.bom_consumption * (1 + l.bom_tolerance)
                               - coalesce(i.cumulative_issuance_qty, 0)) END AS issuance_gross,
         coalesce(m.main_group IN ('Chì') AND i.cumulative_issuance_qty IS NOT NULL, false) AS use_issuance,
         i.issuance_id IS NOT NULL AS has_issuance_data,
         l.bom_consumption, l.bom_tolerance, p.finished_goods_order_qty, p.completion_qty,
         i.cumulative_issuance_qty AS issued_qty
  FROM prod_orders p
  JOIN order_boms l ON p.production_order_id = l.production_order_id
  LEFT JOIN materials m ON l.bom_update = m.bom_update
  LEFT JOIN issued_state i ON l.bom_update = i.bom_update AND p.vpo = i.vpo
  WHERE p.valid_to_ts IS NULL AND l.valid_to_ts IS NULL
    AND p.data_state IN ('RELEASED', 'PARTIALLY_RELEASED', 'PROCESSING')
    AND coalesce(p.completion_percent, 0) < 0.99
    AND p.request_factory_finished_date >= DATE '2026-12-31' - INTERVAL 60 DAY
)
"""

DEMAND_STEPS = (("issued_state", ISSUED_STATE_SQL), ("demand_lines", DEMAND_LINES_SQL))

ISSUANCE_REPLACE_QUERY_SQL = chain(*DEMAND_STEPS, final="SELECT * FROM issued_state")
DEMAND_LINES_QUERY_SQL = chain(
    *DEMAND_STEPS, final=f"SELECT {', '.join(DEMAND_LINES_COLUMNS)} FROM demand_lines"
)
