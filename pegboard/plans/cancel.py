"""Batch cancellation of production orders.

Each request names an order, the quantity finished when production stopped,
a reason and the requesting user. Every request gets a verdict, checked in
this order: the order has no active version (ORDER_NOT_FOUND), it is already
COMPLETED or CANCELLED (INVALID_STATE), the reason is not one of the known
reasons (INVALID_REASON), the quantity is missing, negative or above 110 % of
the ordered quantity (INVALID_QTY); otherwise the order is CANCELLED.

Requests are judged as if run one after another in request time: once a
request has cancelled an order, later requests for it find a CANCELLED order
and get INVALID_STATE.

A successful verdict carries its impact: open purchase requisitions of the
customer order (they would become orphans), active purchase-order lines of
it and how many of them are order-specific (PRIVATE) lines, and warning codes
for each of these and for a finished quantity that differs from the one on
record by more than one unit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegboard.functions import fround
from pegboard.operators.dedup import keep_first
from pegboard.plans.demand import CLOSED_STATES
from pegboard.session import freeze
from pegboard.sources.tables import Tables

# Reasons a cancellation may give.
CANCEL_REASONS = (
    "CUSTOMER_CANCELLED", "SUPPLY_ISSUE", "DESIGN_CHANGE",
    "QUALITY_FAILURE", "CAPACITY_CONSTRAINT", "DUPLICATE_ORDER", "OTHER",
)
# The finished quantity may exceed the ordered quantity by this factor.
MAX_FINAL_SHARE = 1.1
# A finished quantity further than this from the recorded one raises a warning.
QTY_VARIANCE_UNITS = 1.0

REQUEST_COLUMNS = [
    "request_id", "production_order_id", "final_completion_qty", "cancellation_reason",
    "requested_by", "requested_at",
]
VERDICT_COLUMNS = [
    "request_id", "production_order_id", "status", "code", "vpo", "customer", "sku_code",
    "previous_state", "final_qty", "original_qty", "percent_at_cancel", "reason", "cancelled_at",
    "orphaned_prs", "active_po_lines", "private_po_lines", "warnings",
]


def _key(c) -> F.Column:
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def current_orders(prod_orders: DataFrame) -> DataFrame:
    """One active version per order id (the latest when an order has two)."""
    act = prod_orders.filter(F.col("valid_to_ts").isNull()).withColumn("__key", _key("production_order_id"))
    return keep_first(
        act, ["__key"],
        [F.col("valid_from_ts").desc_nulls_last(), F.col("updated_at").desc_nulls_last(),
         F.col("production_order_id")],
    )


def po_impact(po_lines: DataFrame) -> DataFrame:
    """Active purchase-order lines per customer order, and the PRIVATE ones among them."""
    return (
        po_lines.filter(F.coalesce(F.col("is_active"), F.lit(False)) & F.col("vpo").isNotNull())
        .groupBy("vpo")
        .agg(F.count(F.lit(1)).alias("active_po_lines"),
             F.count_if(F.col("fulfillment_mode") == "PRIVATE").alias("private_po_lines"))
    )


def open_requisitions(requisitions: DataFrame | None) -> DataFrame | None:
    if requisitions is None:
        return None
    return (
        requisitions.filter(F.col("consolidation_status") == "OPEN")
        .groupBy("vpo").agg(F.count(F.lit(1)).alias("orphaned_prs"))
    )


def judge_cancellations(requests: DataFrame, prod_orders: DataFrame, po_lines: DataFrame,
                        now: dt.datetime, requisitions: DataFrame | None = None) -> DataFrame:
    """Verdict, impact and warnings for every cancellation request."""
    ts = F.lit(now).cast("timestamp")
    orders = current_orders(prod_orders).select(
        "__key", F.col("production_order_id").alias("__order_id"),
        F.col("vpo").alias("__vpo"), F.col("customer").alias("__customer"),
        F.col("sku_code").alias("__sku"),
        F.upper(F.trim("data_state")).alias("__state"),
        F.coalesce(F.col("completion_qty"), F.lit(0.0)).alias("__done"),
        F.col("finished_goods_order_qty").alias("__qty"),
    )
    r = requests.withColumn("__key", _key("production_order_id")).join(orders, "__key", "left")
    qty = F.col("final_completion_qty")
    base = (
        F.when(F.col("__order_id").isNull(), F.lit("ORDER_NOT_FOUND"))
        .when(F.col("__state").isin(*CLOSED_STATES), F.lit("INVALID_STATE"))
        .when(~F.coalesce(F.col("cancellation_reason").isin(*CANCEL_REASONS), F.lit(False)), F.lit("INVALID_REASON"))
        .when(qty.isNull() | (qty < 0) | (qty > F.col("__qty") * F.lit(MAX_FINAL_SHARE)), F.lit("INVALID_QTY"))
        .otherwise(F.lit("CANCELLED"))
    )
    # Both the first successful request per order and the verdicts read these
    # rows, so they are computed once.
    r = freeze(r.withColumn("__base", base).withColumn("__at", F.struct("requested_at", "request_id")))
    first_win = (
        r.filter(F.col("__base") == "CANCELLED")
        .groupBy("__key").agg(F.min("__at").alias("__first"))
    )
    r = r.join(first_win, "__key", "left")
    later = F.col("__first").isNotNull() & (F.col("__at") > F.col("__first"))
    code = F.when(later, F.lit("INVALID_STATE")).otherwise(F.col("__base"))
    r = r.withColumn("code", code).withColumn(
        "__prev", F.when(later, F.lit("CANCELLED")).otherwise(F.col("__state"))
    )
    impact = po_impact(po_lines).withColumnRenamed("vpo", "__vpo")
    r = r.join(impact, "__vpo", "left")
    prs = open_requisitions(requisitions)
    if prs is not None:
        r = r.join(prs.withColumnRenamed("vpo", "__vpo"), "__vpo", "left")
    else:
        r = r.withColumn("orphaned_prs", F.lit(0).cast("long"))
    ok = F.col("code") == "CANCELLED"
    found = F.col("__order_id").isNotNull()
    n_pr = F.coalesce(F.col("orphaned_prs"), F.lit(0)).cast("long")
    n_po = F.coalesce(F.col("active_po_lines"), F.lit(0)).cast("long")
    n_private = F.coalesce(F.col("private_po_lines"), F.lit(0)).cast("long")
    warnings = F.array_compact(F.array(
        F.when(F.abs(qty - F.col("__done")) > QTY_VARIANCE_UNITS, F.lit("QTY_VARIANCE")),
        F.when(n_pr > 0, F.lit("ORPHANED_PRS")),
        F.when(n_private > 0, F.lit("PRIVATE_DEAD_STOCK")),
        F.when(n_po - n_private > 0, F.lit("ACTIVE_PO_LINES")),
    ))
    show_qty = F.col("code").isin("INVALID_QTY", "CANCELLED")
    return r.select(
        "request_id",
        F.coalesce(F.col("__order_id"), F.col("production_order_id")).alias("production_order_id"),
        F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("ERROR")).alias("status"),
        "code",
        F.when(found, F.col("__vpo")).alias("vpo"),
        F.when(found, F.col("__customer")).alias("customer"),
        F.when(found, F.col("__sku")).alias("sku_code"),
        F.when(found, F.col("__prev")).alias("previous_state"),
        F.when(show_qty, qty).alias("final_qty"),
        F.when(found, F.col("__qty")).alias("original_qty"),
        F.when(ok, fround(F.try_divide(qty, F.col("__qty")) * 100, 1)).alias("percent_at_cancel"),
        F.when(ok, F.col("cancellation_reason")).alias("reason"),
        F.when(ok, ts).alias("cancelled_at"),
        F.when(ok, n_pr).alias("orphaned_prs"),
        F.when(ok, n_po).alias("active_po_lines"),
        F.when(ok, n_private).alias("private_po_lines"),
        F.when(ok, warnings).alias("warnings"),
        F.col("requested_by").alias("__by"),
    )


def apply_cancellations(prod_orders: DataFrame, verdicts: DataFrame, now: dt.datetime) -> DataFrame:
    """The order table after the successful cancellations: every active version of a
    cancelled order becomes CANCELLED with the final quantity and the audit fields."""
    ts = F.lit(now).cast("timestamp")
    won = verdicts.filter(F.col("status") == "SUCCESS").select(
        F.col("production_order_id").alias("__id"), F.col("final_qty").alias("__final"),
        F.col("reason").alias("__reason"), F.col("__by"),
    )
    j = prod_orders.join(won, prod_orders["production_order_id"] == won["__id"], "left")
    hit = F.col("__id").isNotNull() & F.col("valid_to_ts").isNull()

    def upd(c: str, value: F.Column) -> F.Column:
        return F.when(hit, value).otherwise(F.col(c)).cast(prod_orders.schema[c].dataType).alias(c)

    changes = {
        "data_state": F.lit("CANCELLED"),
        "completion_qty": F.col("__final"),
        "completion_percent": F.try_divide(F.col("__final"), F.col("finished_goods_order_qty")),
        "cancellation_reason": F.col("__reason"),
        "cancelled_at": ts,
        "updated_by": F.concat(F.lit("CANCEL:"), F.coalesce(F.col("__by"), F.lit(""))),
        "updated_at": ts,
    }
    return j.select(*[upd(c, changes[c]) if c in changes else F.col(c) for c in prod_orders.columns])


def cancellation_impact(t: Tables) -> DataFrame:
    """Per customer order with cancelled production, what is on order for it: fit for others or not, and not yet ordered.

    Order-specific (PRIVATE) lines become dead stock; all others can serve other customer orders.
    """
    active = t.prod_orders.where("valid_to_ts IS NULL")
    cancelled = F.col("data_state") == "CANCELLED"
    count_ids = lambda condition: F.count_distinct(F.when(condition, F.col("production_order_id")))
    orders = active.groupBy("vpo").agg(
        count_ids(cancelled).alias("cancelled_orders"),
        count_ids(~F.col("data_state").isin(*CLOSED_STATES)).alias("live_orders"),
    ).where("cancelled_orders > 0")
    private = F.coalesce(F.col("fulfillment_mode") == "PRIVATE", F.lit(False))
    lines = t.po_lines.where("is_active AND status <> 'CANCELLED'").withColumn(
        "qty", F.coalesce("actual_received_qty", "loaded_qty", "confirmed_qty", "order_qty")
    ).groupBy("vpo").agg(
        F.count_if(private).alias("dead_lines"), F.sum(F.when(private, F.col("qty"))).alias("dead_qty"),
        F.count_if(~private).alias("reallocatable_lines"), F.sum(F.when(~private, F.col("qty"))).alias("reallocatable_qty"))
    wanted = t.requisitions.where("consolidation_status = 'OPEN'").groupBy("vpo").agg(
        F.count("*").alias("open_requisitions"), F.sum("qty_approved").alias("open_requisition_qty"))
    return orders.join(lines, "vpo", "left").join(wanted, "vpo", "left").na.fill(0)


CANCELLATION_IMPACT_QUERY_SQL = """
WITH o AS (
  SELECT vpo, count(DISTINCT production_order_id) FILTER (WHERE data_state = 'CANCELLED') AS cancelled_orders,
         count(DISTINCT production_order_id) FILTER (WHERE data_state NOT IN ('CANCELLED', 'COMPLETED')) AS live_orders
  FROM prod_orders WHERE valid_to_ts IS NULL GROUP BY vpo),
l AS (SELECT vpo, fulfillment_mode, coalesce(actual_received_qty, loaded_qty, confirmed_qty, order_qty) AS qty
      FROM po_lines WHERE is_active AND status <> 'CANCELLED'),
r AS (SELECT vpo, qty_approved AS qty FROM requisitions WHERE consolidation_status = 'OPEN')
SELECT vpo, cancelled_orders, live_orders,
       (SELECT count(*) FROM l WHERE l.vpo = o.vpo AND l.fulfillment_mode = 'PRIVATE') AS dead_lines,
       (SELECT coalesce(sum(qty), 0) FROM l WHERE l.vpo = o.vpo AND l.fulfillment_mode = 'PRIVATE') AS dead_qty,
       (SELECT count(*) FROM l WHERE l.vpo = o.vpo AND l.fulfillment_mode <> 'PRIVATE') AS reallocatable_lines,
       (SELECT coalesce(sum(qty), 0) FROM l WHERE l.vpo = o.vpo AND l.fulfillment_mode <> 'PRIVATE') AS reallocatable_qty,
       (SELECT count(*) FROM r WHERE r.vpo = o.vpo) AS open_requisitions,
       (SELECT coalesce(sum(qty), 0) FROM r WHERE r.vpo = o.vpo) AS open_requisition_qty
FROM o WHERE cancelled_orders > 0
"""
