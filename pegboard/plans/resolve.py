"""Customer-service resolutions of discrepancy alerts.

A planner answers an alert in one of two ways: accept the customer-service
view (take the sheet's ordered quantity and confirmed finish date) or
override with an own quantity and/or date. ``build_resolutions`` turns those
decisions into staged resolution requests; ``validate_resolutions`` checks a
batch of staged requests, ``apply_to_orders`` applies the valid ones to the
order table (by exact order id, never spread over the orders of a customer
order) and ``close_alerts`` marks their alerts resolved.

Customer orders split into several production orders are ambiguous for a
quantity: accepting the sheet's total or overriding a quantity is blocked
there, only a date can be set, and only with a known order id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegboard.operators.dedup import keep_first
from pegboard.plans.demand import OPEN_STATES

# Finish dates before this day are rejected as typing errors.
EARLIEST_TARGET_DATE = dt.date(2024, 1, 1)

DECISION_COLUMNS = [
    "alert_id", "vpo", "production_order_id", "is_multi_order", "accept_cs", "override_qty",
    "override_date", "cs_order_qty", "cs_confirmed_ffd", "resolution_note", "resolution_status",
]
STAGED_COLUMNS = [
    "resolution_id", "alert_id", "vpo", "production_order_id", "target_order_qty", "target_ffd",
    "resolution_note", "resolved_by", "is_multi_order", "resolution_source", "validation_status",
    "created_at",
]
RESULT_COLUMNS = [
    "resolution_id", "alert_id", "vpo", "production_order_id", "resolution_source", "target_order_qty",
    "target_ffd", "order_count", "check_result", "validation_status", "date_updated", "qty_updated",
    "alert_closed",
]


def build_resolutions(decisions: DataFrame, resolved_by: str, now: dt.datetime) -> DataFrame:
    """Staged resolution requests from planner decisions.

    Rows already submitted, rows without intent (no acceptance, no
    non-negative quantity, no date) and multi-order rows that accept or set a
    quantity are skipped; so are rows that end up with neither a target
    quantity nor a target date. The id hashes the alert, the override values
    and the day, so resubmitting the same decision on the same day stages
    the same request.
    """
    accept = F.coalesce(F.col("accept_cs"), F.lit(False))
    multi = F.coalesce(F.col("is_multi_order"), F.lit(False))
    oq, od = F.col("override_qty"), F.col("override_date")
    submitted = F.coalesce(F.col("resolution_status").contains("SUBMITTED"), F.lit(False))
    intent = accept | (oq >= 0) | od.isNotNull()
    blocked = multi & (oq.isNotNull() | accept)
    target_qty = F.when(~multi, F.when(oq.isNotNull(), oq).when(accept, F.col("cs_order_qty")))
    target_ffd = F.coalesce(od, F.when(accept, F.col("cs_confirmed_ffd")))
    day = now.strftime("%Y%m%d")
    rid = F.concat(F.lit("RES_"), F.upper(F.substring(F.md5(F.concat_ws(
        "_", F.coalesce(F.col("alert_id"), F.lit("")), F.coalesce(oq.cast("string"), F.lit("")),
        F.coalesce(od.cast("string"), F.lit("")), F.lit(day),
    )), 1, 16)))
    d = decisions.filter(~submitted & intent & ~blocked).select(
        rid.alias("resolution_id"), "alert_id", "vpo", "production_order_id",
        target_qty.cast("double").alias("target_order_qty"), target_ffd.cast("date").alias("target_ffd"),
        F.coalesce(F.col("resolution_note"),
                   F.when(accept, F.lit("Accepted CS View")).otherwise(F.lit("Manual Override")))
        .alias("resolution_note"),
        F.lit(resolved_by).alias("resolved_by"),
        multi.alias("is_multi_order"),
        F.when(accept, F.lit("ACCEPT_CS")).otherwise(F.lit("OVERRIDE")).alias("resolution_source"),
        F.lit("PENDING").alias("validation_status"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    return d.filter(F.col("target_order_qty").isNotNull() | F.col("target_ffd").isNotNull())


def validate_resolutions(staged: DataFrame, prod_orders: DataFrame) -> DataFrame:
    """The pending batch (latest row per resolution id) with its check result."""
    batch = keep_first(
        staged.filter(F.col("validation_status") == "PENDING"), ["resolution_id"],
        [F.col("created_at").desc(), F.col("alert_id")],
    )
    counts = (
        prod_orders.filter(F.col("valid_to_ts").isNull() & F.upper(F.trim("data_state")).isin(*OPEN_STATES))
        .groupBy(F.upper(F.trim("vpo")).alias("__vpo")).agg(F.count(F.lit(1)).alias("order_count"))
    )
    v = batch.join(counts, F.upper(F.trim(batch["vpo"])) == counts["__vpo"], "left").drop("__vpo")
    multi = F.coalesce(F.col("is_multi_order"), F.lit(False))
    pid = F.col("production_order_id")
    check = (
        F.when(F.col("target_order_qty") < 0, F.lit("QUANTITY_NEGATIVE"))
        .when(F.col("target_ffd") < F.lit(EARLIEST_TARGET_DATE), F.lit("DATE_TOO_EARLY"))
        .when((F.col("resolution_source") == "ACCEPT_CS") & multi,
              F.lit("SHEET_COVERS_SEVERAL_ORDERS"))
        .when(multi & (pid.isNull() | (pid == "MISMATCH")),
              F.lit("ORDER_ID_NEEDED"))
        .otherwise(F.lit("VALID"))
    )
    return v.withColumn("order_count", F.coalesce(F.col("order_count"), F.lit(0)).cast("long")) \
        .withColumn("check_result", check)


def _targets(valid: DataFrame, value: str) -> DataFrame:
    """One target per order id: the latest valid request that sets ``value``."""
    hits = valid.filter(F.col(value).isNotNull())
    return keep_first(hits, ["production_order_id"],
                      [F.col("created_at").desc(), F.col("resolution_id").desc()]).select(
        F.col("production_order_id").alias(f"__{value}_id"), F.col(value).alias(f"__{value}"),
        F.col("resolved_by").alias(f"__{value}_by"),
    )


def apply_to_orders(prod_orders: DataFrame, validated: DataFrame, now: dt.datetime) -> DataFrame:
    """Order table after the valid resolutions: dates on active open orders,
    quantities on active orders, matched by exact order id."""
    ts = F.lit(now).cast("timestamp")
    valid = validated.filter(F.col("check_result") == "VALID")
    dates = _targets(valid, "target_ffd")
    qtys = _targets(valid, "target_order_qty")
    j = (
        prod_orders
        .join(dates, prod_orders["production_order_id"] == dates["__target_ffd_id"], "left")
        .join(qtys, prod_orders["production_order_id"] == qtys["__target_order_qty_id"], "left")
    )
    active = F.col("valid_to_ts").isNull()
    set_date = active & F.upper(F.trim("data_state")).isin(*OPEN_STATES) & F.col("__target_ffd_id").isNotNull()
    set_qty = active & F.col("__target_order_qty_id").isNotNull()
    out = []
    for c in prod_orders.columns:
        typ = prod_orders.schema[c].dataType
        if c == "request_factory_finished_date":
            e = F.when(set_date, F.col("__target_ffd")).otherwise(F.col(c))
        elif c == "finished_goods_order_qty":
            e = F.when(set_qty, F.col("__target_order_qty")).otherwise(F.col(c))
        elif c == "updated_by":
            e = (F.when(set_qty, F.concat(F.lit("CS_RES_QTY:"), F.col("__target_order_qty_by")))
                 .when(set_date, F.concat(F.lit("CS_RES_DATE:"), F.col("__target_ffd_by")))
                 .otherwise(F.col(c)))
        elif c == "updated_at":
            e = F.when(set_qty | set_date, ts).otherwise(F.col(c))
        else:
            e = F.col(c)
        out.append(e.cast(typ).alias(c))
    return j.select(*out)


def close_alerts(alert_log: DataFrame, validated: DataFrame, now: dt.datetime) -> DataFrame:
    """Alert log with the alerts of valid resolutions marked RESOLVED."""
    ts = F.lit(now).cast("timestamp")
    closing = keep_first(
        validated.filter(F.col("check_result") == "VALID"), ["alert_id"],
        [F.col("created_at").desc(), F.col("resolution_id").desc()],
    ).select(F.col("alert_id").alias("__aid"), F.col("resolution_source").alias("__src"),
             F.col("resolution_note").alias("__note"))
    j = alert_log.join(closing, alert_log["alert_id"] == closing["__aid"], "left")
    hit = F.col("__aid").isNotNull()
    repl = {"status": F.lit("RESOLVED"), "resolved_at": ts, "resolution": F.col("__src"), "note": F.col("__note")}
    return j.select(*[
        (F.when(hit, repl[c]).otherwise(F.col(c)) if c in repl else F.col(c))
        .cast(alert_log.schema[c].dataType).alias(c)
        for c in alert_log.columns
    ])


def resolution_outcomes(validated: DataFrame, prod_orders: DataFrame) -> DataFrame:
    """Per staged request: check result, final status and what it changed."""
    active = prod_orders.filter(F.col("valid_to_ts").isNull()).groupBy(
        F.col("production_order_id").alias("__pid")
    ).agg(F.max(F.upper(F.trim("data_state")).isin(*OPEN_STATES)).alias("__open"))
    j = validated.join(active, validated["production_order_id"] == active["__pid"], "left")
    valid = F.col("check_result") == "VALID"
    return j.select(
        "resolution_id", "alert_id", "vpo", "production_order_id", "resolution_source",
        "target_order_qty", "target_ffd", "order_count", "check_result",
        F.when(valid, F.lit("PROCESSED")).otherwise(F.lit("ERROR")).alias("validation_status"),
        (valid & F.col("target_ffd").isNotNull() & F.coalesce(F.col("__open"), F.lit(False))).alias("date_updated"),
        (valid & F.col("target_order_qty").isNotNull() & F.col("__pid").isNotNull()).alias("qty_updated"),
        valid.alias("alert_closed"),
    )
