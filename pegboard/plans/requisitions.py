"""Approved requisitions: buyers' decisions are merged in, and carts become issued purchase orders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegboard.operators.dedup import keep_first
from pegboard.operators.merge import merge_upsert
from pegboard.operators.numbering import number_within

DECISION_COLUMNS = [
    "requisition_id", "decision_id", "verdict", "demand_id", "supplier_id", "bom_update", "vpo",
    "fulfillment_mode", "qty_approved", "final_unit_price", "requested_delivery_date", "date_code", "pic",
    "consolidation_status",
]
ACCEPTED = ("INSERTED", "UPDATED")
DEFAULT_NOW = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)
# A decision that waits longer than this is stuck.
LONGEST_WAIT = dt.timedelta(minutes=30)


def decision_outcomes(decisions: DataFrame, suppliers: DataFrame, requisitions: DataFrame) -> DataFrame:
    """The latest pending decision of each requisition with its verdict.

    An older decision never counts, even where the latest one is rejected.
    """
    latest = keep_first(
        decisions.filter(F.col("validation_status") == "PENDING"), ["requisition_id"],
        [F.col("updated_at").desc(), F.col("decision_id").desc()],
    )
    known = suppliers.select("supplier_id", F.lit(True).alias("__known")).distinct()
    held = requisitions.select("requisition_id", F.lit(True).alias("__held")).distinct()
    verdict = (
        F.when(F.col("__known").isNull(), F.lit("UNKNOWN_SUPPLIER"))
        .when(~F.coalesce(F.col("qty_to_approve") > 0, F.lit(False)), F.lit("BAD_QUANTITY"))
        .when(F.col("__held"), F.lit("UPDATED"))
        .otherwise(F.lit("INSERTED"))
    )
    judged = latest.join(known, "supplier_id", "left").join(held, "requisition_id", "left")
    return judged.withColumns({"verdict": verdict, "qty_approved": F.col("qty_to_approve")}).withColumn(
        "consolidation_status", F.when(F.col("verdict").isin(*ACCEPTED), F.lit("OPEN"))
    ).select(*DECISION_COLUMNS, "updated_by", "updated_at")


def merge_decisions(requisitions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The requisitions after all accepted decisions. Every value of a decision replaces the old one, also with NULL."""
    accepted = outcomes.filter(F.col("verdict").isin(*ACCEPTED)).drop("decision_id", "verdict")
    return merge_upsert(requisitions, accepted, ["requisition_id"])


def close_decisions(decisions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The decisions with none of a judged requisition left pending, and ``error_reason``.

    Merged decisions become PROCESSED. Rejected ones become ERROR with the verdict as the reason, and
    so do older ones, which were SUPERSEDED.
    """
    judged = outcomes.select("requisition_id", F.col("decision_id").alias("__latest"), F.col("verdict").alias("__verdict"))
    open_now = (F.col("validation_status") == "PENDING") & F.col("__latest").isNotNull()
    latest = F.col("decision_id") == F.col("__latest")
    merged = latest & F.col("__verdict").isin(*ACCEPTED)
    reason = F.when(open_now & ~latest, F.lit("SUPERSEDED")).when(open_now & ~merged, F.col("__verdict"))
    old_reason = F.col("error_reason") if "error_reason" in decisions.columns else F.lit(None).cast("string")
    return decisions.join(judged, "requisition_id", "left").withColumns({
        "error_reason": F.coalesce(reason, old_reason),
        "validation_status": F.when(open_now & merged, F.lit("PROCESSED")).when(open_now, F.lit("ERROR"))
        .otherwise(F.col("validation_status")),
    }).select(*dict.fromkeys([*decisions.columns, "error_reason"]))


def rule_report(rules: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """One row per rule: how many rows it ``checked`` and how many broke it, also where there was none to check.

    A rule is the rows it applies to and the condition that breaks it; a condition that is NULL doesn't.
    """
    rows = [checked.agg(F.count("*").alias("checked"), F.count_if(broken).alias("violations"))
            .select(F.lit(name).alias("check_name"), "checked", "violations") for name, (checked, broken) in rules.items()]
    return reduce(DataFrame.unionByName, rows).withColumn("status", F.when(F.col("violations") > 0, "FAIL").otherwise("PASS"))


def decision_merge_audit(decisions: DataFrame, requisitions: DataFrame, as_of: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Whether buyers' decisions reached the requisitions completely and unchanged, and none is stuck in the queue."""
    done = decisions.where("validation_status = 'PROCESSED'")
    held = requisitions.groupBy("requisition_id").agg(F.max_by("qty_approved", "updated_at").alias("qty_approved"), F.lit(True).alias("held"))
    last = keep_first(done, ["requisition_id"], [F.col("updated_at").desc(), F.col("decision_id").desc()])
    return rule_report({
        "NEGATIVE_QTY": (decisions, F.col("qty_to_approve") < 0),
        "STUCK_PENDING": (decisions.where("validation_status = 'PENDING'"), F.col("updated_at") < F.lit(as_of - LONGEST_WAIT)),
        "NOT_MERGED": (done.join(held, "requisition_id", "left"), F.col("held").isNull()),
        "QTY_CHANGED": (last.join(held, "requisition_id"), ~F.coalesce(F.col("qty_to_approve") == F.col("qty_approved"), F.lit(False))),
    })


DECISION_MERGE_AUDIT_QUERY_SQL = """
SELECT *, CASE WHEN violations > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (
  SELECT 'NEGATIVE_QTY' AS check_name, count(*) AS checked, count(*) FILTER (WHERE qty_to_approve < 0) AS violations FROM purchase_decisions
  UNION ALL
  SELECT 'STUCK_PENDING', count(*), count(*) FILTER (WHERE updated_at < TIMESTAMPTZ '2026-12-30 23:30:00+00')
  FROM purchase_decisions WHERE validation_status = 'PENDING'
  UNION ALL
  SELECT 'NOT_MERGED', count(*), count(*) FILTER (WHERE requisition_id NOT IN (SELECT requisition_id FROM requisitions))
  FROM purchase_decisions WHERE validation_status = 'PROCESSED'
  UNION ALL
  SELECT 'QTY_CHANGED', count(*), count(*) FILTER (WHERE (d.qty_to_approve = r.qty_approved) IS NOT TRUE)
  FROM (SELECT * FROM purchase_decisions WHERE validation_status = 'PROCESSED'
        QUALIFY row_number() OVER (PARTITION BY requisition_id ORDER BY updated_at DESC, decision_id DESC) = 1) d
  JOIN (SELECT requisition_id, arg_max(qty_approved, updated_at) AS qty_approved FROM requisitions GROUP BY ALL) r USING (requisition_id))
"""

PURCHASE_DECISION_MERGE_QUERY_SQL = """
SELECT requisition_id, decision_id, verdict, demand_id, supplier_id, bom_update, vpo, fulfillment_mode,
       qty_to_approve AS qty_approved, final_unit_price, requested_delivery_date, date_code, pic,
       CASE WHEN verdict IN ('INSERTED', 'UPDATED') THEN 'OPEN' END AS consolidation_status
FROM (
  SELECT *, CASE WHEN supplier_id IS NULL OR supplier_id NOT IN (SELECT supplier_id FROM suppliers) THEN 'UNKNOWN_SUPPLIER'
                 WHEN qty_to_approve IS NULL OR qty_to_approve <= 0 THEN 'BAD_QUANTITY'
                 WHEN requisition_id IN (SELECT requisition_id FROM requisitions) THEN 'UPDATED'
                 ELSE 'INSERTED' END AS verdict
  FROM purchase_decisions WHERE validation_status = 'PENDING'
  QUALIFY row_number() OVER (PARTITION BY requisition_id ORDER BY updated_at DESC, decision_id DESC) = 1)
"""


LINE_IDENTITY = ["cart_id", "vpo", "bom_update", "unit_price", "date_code"]
LINE_COLUMNS = [
    "cart_id", "line_number", "po_document_id", "po_line_id", "supplier_id", "bom_update", "vpo", "date_code",
    "fulfillment_mode", "order_qty", "unit_price", "line_total", "final_requested_delivery_date", "status", "is_active",
]


def issued_lines(requisitions: DataFrame) -> DataFrame:
    """Purchase-order lines of every cart whose requisitions are all open and from one supplier.

    Requisitions alike in material, price, customer order and date code form one line. Document ids are
    hashes of the cart and its newest change, so a repeated run gives the same ones, and a cart that was
    reopened gets a new document.
    """
    rows = requisitions.filter(F.col("cart_id").isNotNull())
    carts = rows.groupBy("cart_id").agg(
        F.min("supplier_id").alias("supplier_id"), F.max("supplier_id").alias("__other"),
        F.count(F.lit(1)).alias("__rows"), F.count("supplier_id").alias("__named"),
        F.count_if(F.col("consolidation_status") == "OPEN").alias("__open"),
        F.unix_micros(F.max("updated_at")).alias("__changed"),
    ).filter("supplier_id = __other AND __named = __rows AND __open = __rows").select(
        "cart_id", "supplier_id", F.concat(F.lit("CART_"), F.md5(F.concat_ws("|", "cart_id", "__changed"))).alias("po_document_id"))
    code = F.trim("date_code")
    lines = rows.withColumns({"date_code": F.when(code != "", code), "unit_price": F.col("final_unit_price")}).groupBy(
        *LINE_IDENTITY
    ).agg(
        F.min("fulfillment_mode").alias("fulfillment_mode"), F.sum("qty_approved").alias("order_qty"),
        F.min("requested_delivery_date").alias("final_requested_delivery_date"),
    ).join(carts, "cart_id")
    # A cart may hold a large share of all lines, so they are not numbered in one window.
    numbered = number_within(lines, ["cart_id"], LINE_IDENTITY[1:])
    return numbered.withColumns({
        "line_number": F.col("line_number").cast("bigint"),
        "po_line_id": F.concat_ws("_", "po_document_id", "line_number"),
        "line_total": F.col("order_qty") * F.col("unit_price"),
        "status": F.lit("ISSUED"), "is_active": F.lit(True),
    }).select(*LINE_COLUMNS)


def document_headers(lines: DataFrame) -> DataFrame:
    """One header for each issued document, with its totals."""
    return lines.groupBy("po_document_id", "cart_id", "supplier_id", "status").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("total_amount"),
        F.min("final_requested_delivery_date").alias("earliest_due_date"),
    )


def consolidate_requisitions(requisitions: DataFrame, headers: DataFrame) -> DataFrame:
    """The requisitions with those of issued carts marked CONSOLIDATED and linked by ``po_document_id``."""
    links = headers.select("cart_id", F.col("po_document_id").alias("__document"))
    old = F.col("po_document_id") if "po_document_id" in requisitions.columns else F.lit(None).cast("string")
    return requisitions.join(links, "cart_id", "left").withColumns({
        "consolidation_status": F.when(F.col("__document").isNotNull(), F.lit("CONSOLIDATED"))
        .otherwise(F.col("consolidation_status")),
        "po_document_id": F.coalesce("__document", old),
    }).select(*dict.fromkeys([*requisitions.columns, "po_document_id"]))


def track_lines(po_lines: DataFrame, lines: DataFrame, at) -> DataFrame:
    """The tracked purchase lines, and the issued ones that aren't tracked yet, from time ``at`` on."""
    new = lines.join(po_lines.select("po_line_id"), "po_line_id", "left_anti").withColumns(
        {"initialized_at": F.lit(at).cast("timestamp"), "updated_at": F.lit(at).cast("timestamp")})
    return po_lines.unionByName(new.select(*[c for c in po_lines.columns if c in new.columns]), allowMissingColumns=True)


CART_ISSUE_HANDOVER_QUERY_SQL = """
WITH carts AS (
  SELECT cart_id, min(supplier_id) AS supplier_id,
         'CART_' || md5(concat_ws('|', cart_id, epoch_us(max(updated_at)))) AS po_document_id
  FROM requisitions WHERE cart_id IS NOT NULL GROUP BY 1
  HAVING count(*) FILTER (WHERE consolidation_status = 'OPEN') = count(*) AND count(supplier_id) = count(*)
     AND count(DISTINCT supplier_id) = 1),
lines AS (
  SELECT cart_id, bom_update, final_unit_price AS unit_price, vpo, nullif(trim(date_code, ' '), '') AS date_code,
         min(fulfillment_mode) AS fulfillment_mode, sum(qty_approved) AS order_qty, min(requested_delivery_date) AS due
  FROM requisitions GROUP BY ALL)
SELECT cart_id, line_number, po_document_id, po_document_id || '_' || line_number AS po_line_id, supplier_id, bom_update, vpo, date_code, fulfillment_mode,
       order_qty, unit_price, order_qty * unit_price AS line_total, due AS final_requested_delivery_date,
       'ISSUED' AS status, true AS is_active
FROM (SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY vpo NULLS FIRST, bom_update NULLS FIRST,
                                   unit_price NULLS FIRST, date_code NULLS FIRST) AS line_number
      FROM lines) JOIN carts USING (cart_id)
"""
