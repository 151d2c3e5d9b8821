"""Execution: purchase-order tracking, supplier feedback, stock counts, issuance codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pegboard.functions import first_non_null, hash_id, unit_code
from pegboard.operators.dedup import keep_first
from pegboard.plans.balance import BALANCE_STEPS, stock_reset
from pegboard.plans.demand import DEFAULT_AS_OF
from pegboard.plans.sqltext import chain
from pegboard.sources.tables import Tables

# Lines this many days past their effective date are assumed received.
OVERDUE_DAYS = 7
# Stock counts older than this many days are flagged stale.
STALE_COUNT_DAYS = 30
SHORT_CODE_LENGTH = 6

FEEDBACK_COLUMNS = [
    "po_line_id", "confirmed_qty", "loaded_qty", "actual_received_qty", "agreed_delivery_date",
    "current_eta", "actual_arrival_date", "closure_reason", "status",
]


def _non_empty(c: F.Column) -> F.Column:
    return c.isNotNull() & (c != "")


def latest_pending_feedback(feedback: DataFrame) -> DataFrame:
    """Latest PENDING feedback row per purchase-order line."""
    return keep_first(
        feedback.filter(F.col("feedback_status") == "PENDING"),
        ["po_line_id"], [F.col("updated_at").desc(), F.col("feedback_log_id").desc()],
    )


def apply_feedback(lines: DataFrame, feedback_rows: DataFrame) -> DataFrame:
    """Tracked lines after one feedback row each: null-preserving waterfall and status ladder.

    ``feedback_rows`` holds at most one row per line; lines without feedback
    are not returned, feedback for unknown lines is ignored.
    """
    fb = feedback_rows.select(
        "po_line_id",
        *[F.col(c).alias(f"fb_{c}") for c in (
            "confirmed_qty", "loaded_qty", "actual_received_qty", "agreed_delivery_date",
            "current_eta", "actual_arrival_date", "closure_reason",
        )],
    )
    j = lines.join(fb, "po_line_id", "inner")
    reason = _non_empty(F.col("fb_closure_reason"))
    declined = F.coalesce(F.col("fb_confirmed_qty") == 0, F.lit(False))
    confirmed = F.when(reason, F.lit(0.0)).otherwise(F.coalesce("fb_confirmed_qty", "confirmed_qty"))
    loaded = F.coalesce("fb_loaded_qty", "loaded_qty")
    received = F.coalesce("fb_actual_received_qty", "actual_received_qty")
    agreed = F.coalesce("fb_agreed_delivery_date", "agreed_delivery_date")
    eta = F.coalesce("fb_current_eta", "current_eta")
    arrival = F.coalesce("fb_actual_arrival_date", "actual_arrival_date")
    closure = (
        F.when(reason, F.col("fb_closure_reason"))
        .when(declined, F.lit("SUPPLIER_DECLINED"))
        .otherwise(F.col("closure_reason"))
    )
    status = (
        F.when(reason | declined, F.lit("CANCELLED"))
        .when(arrival.isNotNull(), F.lit("ARRIVED"))
        .when(loaded.isNotNull(), F.lit("IN_TRANSIT"))
        .when(F.coalesce(eta > F.coalesce(agreed, F.col("final_requested_delivery_date")), F.lit(False)),
              F.lit("DELAYED"))
        .when(eta.isNotNull(), F.lit("IN_TRANSIT"))
        .when(confirmed.isNotNull() | agreed.isNotNull(), F.lit("CONFIRMED"))
        .otherwise(F.col("status"))
    )
    return j.select(
        "po_line_id", confirmed.alias("confirmed_qty"), loaded.alias("loaded_qty"),
        received.alias("actual_received_qty"), agreed.alias("agreed_delivery_date"),
        eta.alias("current_eta"), arrival.alias("actual_arrival_date"),
        closure.alias("closure_reason"), status.alias("status"),
    )


SUPPLIER_FEEDBACK_APPLY_SQL = """
WITH fb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_line_id
                                   ORDER BY updated_at DESC, feedback_log_id DESC) AS rn
                           FROM supplier_feedback WHERE feedback_status = 'PENDING') WHERE rn = 1),
j AS (
  SELECT l.po_line_id, l.status AS old_status, l.final_requested_delivery_date AS frd,
         l.closure_reason AS old_reason,
         f.closure_reason IS NOT NULL AND f.closure_reason <> '' AS has_reason,
         coalesce(f.confirmed_qty = 0, false) AS declined, f.closure_reason AS fb_reason,
         CASE WHEN f.closure_reason IS NOT NULL AND f.closure_reason <> '' THEN 0.0
              ELSE coalesce(f.confirmed_qty, l.confirmed_qty) END AS confirmed_qty,
         coalesce(f.loaded_qty, l.loaded_qty) AS loaded_qty,
         coalesce(f.actual_received_qty, l.actual_received_qty) AS actual_received_qty,
         coalesce(f.agreed_delivery_date, l.agreed_delivery_date) AS agreed_delivery_date,
         coalesce(f.current_eta, l.current_eta) AS current_eta,
         coalesce(f.actual_arrival_date, l.actual_arrival_date) AS actual_arrival_date
  FROM po_lines l JOIN fb f ON l.po_line_id = f.po_line_id)
SELECT po_line_id, confirmed_qty, loaded_qty, actual_received_qty, agreed_delivery_date, current_eta,
       actual_arrival_date,
       CASE WHEN has_reason THEN fb_reason WHEN declined THEN 'SUPPLIER_DECLINED' ELSE old_reason END
         AS closure_reason,
       CASE WHEN has_reason OR declined THEN 'CANCELLED'
            WHEN actual_arrival_date IS NOT NULL THEN 'ARRIVED'
            WHEN loaded_qty IS NOT NULL THEN 'IN_TRANSIT'
            WHEN coalesce(current_eta > coalesce(agreed_delivery_date, frd), false) THEN 'DELAYED'
            WHEN current_eta IS NOT NULL THEN 'IN_TRANSIT'
            WHEN confirmed_qty IS NOT NULL OR agreed_delivery_date IS NOT NULL THEN 'CONFIRMED'
            ELSE old_status END AS status
FROM j
"""


def merge_feedback_into_lines(lines: DataFrame, updated: DataFrame) -> DataFrame:
    """po_lines with the feedback-updated columns replaced for the matched lines."""
    cols = [c for c in FEEDBACK_COLUMNS if c != "po_line_id"]
    u = updated.select("po_line_id", *[F.col(c).alias(f"__u_{c}") for c in cols], F.lit(True).alias("__hit"))
    j = lines.join(u, "po_line_id", "left")
    return j.select(*[
        F.when(F.col("__hit"), F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in lines.columns
    ])


def mark_feedback_applied(feedback: DataFrame, applied: DataFrame) -> DataFrame:
    """Feedback rows chosen for a known line become APPLIED; others keep their status."""
    ids = applied.select("feedback_log_id").withColumn("__applied", F.lit(True))
    j = feedback.join(ids, "feedback_log_id", "left")
    return j.withColumn(
        "feedback_status",
        F.when(F.col("__applied"), F.lit("APPLIED")).otherwise(F.col("feedback_status")),
    ).select(*feedback.columns)


def overdue_janitor(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active lines whose effective date is at least seven days past: assumed received."""
    eff = first_non_null(
        "actual_arrival_date", "current_eta", "agreed_delivery_date", "final_requested_delivery_date"
    )
    due = lines.filter(F.col("is_active") & (eff <= F.date_sub(F.lit(as_of), OVERDUE_DAYS)))
    return due.select(
        "po_line_id", eff.alias("effective_date"),
        F.lit("ASSUMED_RECEIVED").alias("status"), F.lit(False).alias("is_active"),
        F.lit("AUTO_JANITOR_OVERDUE").alias("closure_reason"),
    )


OVERDUE_JANITOR_SQL = """
SELECT po_line_id,
       coalesce(actual_arrival_date, current_eta, agreed_delivery_date, final_requested_delivery_date)
         AS effective_date,
       'ASSUMED_RECEIVED' AS status, false AS is_active, 'AUTO_JANITOR_OVERDUE' AS closure_reason
FROM po_lines
WHERE is_active AND coalesce(actual_arrival_date, current_eta, agreed_delivery_date,
                             final_requested_delivery_date) <= DATE '2026-12-31' - INTERVAL 7 DAY
"""

def orphaned_supply(t: Tables) -> DataFrame:
    """Open purchase lines of customer orders that have a cancelled production order."""
    lines = t.po_lines.filter(
        F.col("is_active") & (F.col("status") != "CANCELLED") & F.col("vpo").isNotNull()
    )
    cancelled = t.prod_orders.filter(
        F.col("valid_to_ts").isNull() & (F.col("data_state") == "CANCELLED")
    ).select("vpo", "production_order_id")
    j = lines.join(cancelled, "vpo", "inner")
    st = F.col("status")
    risk = (
        F.when(st.isin("IN_TRANSIT", "ARRIVED"), F.lit("HIGH"))
        .when(st.isin("CONFIRMED", "DELAYED"), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
    action = (
        F.when(risk == "HIGH", F.lit("REDIRECT_TO_STOCK"))
        .when(risk == "MEDIUM", F.lit("NEGOTIATE_CANCEL"))
        .otherwise(F.lit("CANCEL_PO"))
    )
    out = j.select(
        "po_line_id", "vpo", "production_order_id", "bom_update", "status",
        first_non_null("actual_received_qty", "loaded_qty", "confirmed_qty", "order_qty").alias("open_qty"),
        risk.alias("risk_level"), action.alias("recommended_action"),
    )
    rank = F.when(F.col("risk_level") == "HIGH", 0).when(F.col("risk_level") == "MEDIUM", 1).otherwise(2)
    return out.orderBy(rank, F.col("open_qty").desc_nulls_last(), "po_line_id", "production_order_id")


ORPHANED_SUPPLY_SQL = """
SELECT l.po_line_id, l.vpo, p.production_order_id, l.bom_update, l.status,
       coalesce(l.actual_received_qty, l.loaded_qty, l.confirmed_qty, l.order_qty) AS open_qty,
       CASE WHEN l.status IN ('IN_TRANSIT', 'ARRIVED') THEN 'HIGH'
            WHEN l.status IN ('CONFIRMED', 'DELAYED') THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CASE WHEN l.status IN ('IN_TRANSIT', 'ARRIVED') THEN 'REDIRECT_TO_STOCK'
            WHEN l.status IN ('CONFIRMED', 'DELAYED') THEN 'NEGOTIATE_CANCEL' ELSE 'CANCEL_PO' END
         AS recommended_action
FROM po_lines l JOIN prod_orders p ON l.vpo = p.vpo
WHERE l.is_active AND l.status <> 'CANCELLED' AND l.vpo IS NOT NULL
  AND p.valid_to_ts IS NULL AND p.data_state = 'CANCELLED'
"""


def supplier_portal_feed(t: Tables) -> DataFrame:
    """Active purchase lines per supplier with header defaults."""
    names = t.suppliers.select("supplier_id", F.trim("supplier_name").alias("__name"))
    j = t.po_lines.filter(F.col("is_active")).join(names, "supplier_id", "left")
    return j.select(
        "po_line_id", "po_document_id", "supplier_id",
        F.coalesce(F.col("__name"), F.lit("UNKNOWN")).alias("supplier_name"),
        "bom_update", "status",
        first_non_null("confirmed_qty", "order_qty").alias("promised_qty"),
        first_non_null("agreed_delivery_date", "final_requested_delivery_date").alias("promised_date"),
    )


SUPPLIER_PORTAL_FEED_SQL = """
SELECT l.po_line_id, l.po_document_id, l.supplier_id, coalesce(trim(s.supplier_name, ' '), 'UNKNOWN') AS supplier_name,
       l.bom_update, l.status, coalesce(l.confirmed_qty, l.order_qty) AS promised_qty,
       coalesce(l.agreed_delivery_date, l.final_requested_delivery_date) AS promised_date
FROM po_lines l LEFT JOIN suppliers s ON l.supplier_id = s.supplier_id
WHERE l.is_active
"""


def issuance_code_resolve(t: Tables) -> DataFrame:
    """Warehouse feed codes resolved to material codes: exact first, else a 6-digit short code
    within the same material group. Both passes are equi-joins on derived keys."""
    feed = t.issuance.select("source_bom_code", "main_group").distinct().withColumn(
        "__grp", F.lower(F.trim("main_group"))
    )
    mats = t.materials.filter(F.col("bom_status") == "ACTIVE").select(
        F.col("bom_update").alias("__code"),
        F.lower(F.trim("main_group")).alias("__grp"),
    )
    exact = feed.join(
        mats, (feed["source_bom_code"] == mats["__code"]) & (feed["__grp"] == mats["__grp"]), "inner"
    ).select("source_bom_code", "main_group", F.col("__code").alias("bom_update"), F.lit(1).alias("__prio"))
    short_mats = mats.withColumn("__tail", F.substring("__code", -SHORT_CODE_LENGTH, SHORT_CODE_LENGTH))
    short_feed = feed.filter(F.length("source_bom_code") == SHORT_CODE_LENGTH)
    short = short_feed.join(
        short_mats,
        (short_feed["source_bom_code"] == short_mats["__tail"]) & (short_feed["__grp"] == short_mats["__grp"]),
        "inner",
    ).select("source_bom_code", "main_group", F.col("__code").alias("bom_update"), F.lit(2).alias("__prio"))
    best = keep_first(exact.unionByName(short), ["source_bom_code", "main_group"],
                      [F.col("__prio").asc(), F.col("bom_update").asc()])
    return best.select(
        "source_bom_code", "main_group", "bom_update",
        F.when(F.col("__prio") == 1, F.lit("EXACT")).otherwise(F.lit("SHORT_CODE")).alias("method"),
    )


ISSUANCE_CODE_RESOLVE_SQL = """
WITH feed AS (SELECT DISTINCT source_bom_code, main_group FROM issuance),
m AS (SELECT bom_update, lower(trim(main_group, ' ')) AS grp FROM materials WHERE bom_status = 'ACTIVE'),
c AS (
  SELECT f.source_bom_code, f.main_group, m.bom_update, 1 AS prio
  FROM feed f JOIN m ON f.source_bom_code = m.bom_update AND lower(trim(f.main_group, ' ')) = m.grp
  UNION ALL
  SELECT f.source_bom_code, f.main_group, m.bom_update, 2
  FROM feed f JOIN m ON length(f.source_bom_code) = 6 AND ends_with(m.bom_update, f.source_bom_code)
                    AND lower(trim(f.main_group, ' ')) = m.grp)
SELECT source_bom_code, main_group, bom_update, CASE WHEN prio = 1 THEN 'EXACT' ELSE 'SHORT_CODE' END AS method
FROM (SELECT *, row_number() OVER (PARTITION BY source_bom_code, main_group ORDER BY prio, bom_update) AS rn
      FROM c) WHERE rn = 1
"""


def stock_batch_fingerprint(t: Tables) -> DataFrame:
    """Fingerprint of each stock-count batch; a batch equal to the one before is a repeat."""
    rows = t.stock_counts.filter(
        F.col("warehouse_id").isNotNull() & (F.trim("warehouse_id") != "")
    )
    g = rows.groupBy("upload_batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min_by(F.struct("extracted_snapshot_date", "raw_bom_update"), F.col("upload_id")).alias("__first"),
        F.max_by("raw_bom_update", F.col("upload_id")).alias("last_code"),
        F.min("uploaded_at").alias("__started"),
    )
    g = g.select(
        "upload_batch_id", "row_count",
        F.col("__first.extracted_snapshot_date").alias("snapshot_date"),
        F.col("__first.raw_bom_update").alias("first_code"), "last_code", "__started",
    )
    fp = F.md5(F.concat_ws(
        "|", F.col("row_count").cast("string"),
        F.coalesce(F.col("snapshot_date").cast("string"), F.lit("")),
        F.coalesce(F.col("first_code"), F.lit("")), F.coalesce(F.col("last_code"), F.lit("")),
    ))
    g = g.withColumn("fingerprint", fp)
    # One row per batch: this window orders the (small) batch table, not the counts.
    w = Window.orderBy("__started", "upload_batch_id")
    return g.withColumn(
        "is_repeat", F.coalesce(F.lag("fingerprint").over(w) == F.col("fingerprint"), F.lit(False))
    ).drop("__started")


STOCK_BATCH_FINGERPRINT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY upload_batch_id ORDER BY upload_id) AS rn_first,
                     row_number() OVER (PARTITION BY upload_batch_id ORDER BY upload_id DESC) AS rn_last
           FROM stock_counts WHERE warehouse_id IS NOT NULL AND trim(warehouse_id, ' ') <> ''),
g AS (
  SELECT upload_batch_id, count(*) AS row_count,
         max(CASE WHEN rn_first = 1 THEN extracted_snapshot_date END) AS snapshot_date,
         max(CASE WHEN rn_first = 1 THEN raw_bom_update END) AS first_code,
         max(CASE WHEN rn_last = 1 THEN raw_bom_update END) AS last_code,
         min(uploaded_at) AS started
  FROM r GROUP BY 1),
f AS (SELECT *, md5(CAST(row_count AS VARCHAR) || '|' || coalesce(CAST(snapshot_date AS VARCHAR), '') || '|' ||
                    coalesce(first_code, '') || '|' || coalesce(last_code, '')) AS fingerprint FROM g)
SELECT upload_batch_id, row_count, snapshot_date, first_code, last_code, fingerprint,
       coalesce(lag(fingerprint) OVER (ORDER BY started, upload_batch_id) = fingerprint, false) AS is_repeat
FROM f
"""


def stock_snapshot_check(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Verdict per stock-count batch on its snapshot date."""
    g = t.stock_counts.groupBy("upload_batch_id").agg(F.max("extracted_snapshot_date").alias("snapshot_date"))
    a = F.lit(as_of)
    return g.select(
        "upload_batch_id", "snapshot_date",
        F.datediff(a, F.col("snapshot_date")).alias("age_days"),
        F.when(F.col("snapshot_date").isNull(), F.lit("REJECT_EMPTY"))
        .when(F.col("snapshot_date") > a, F.lit("REJECT_FUTURE"))
        .when(F.col("snapshot_date") < F.date_sub(a, STALE_COUNT_DAYS), F.lit("WARN_STALE"))
        .otherwise(F.lit("OK")).alias("verdict"),
    )


STOCK_SNAPSHOT_CHECK_SQL = """
SELECT upload_batch_id, snapshot_date, CAST(DATE '2026-12-31' - snapshot_date AS INTEGER) AS age_days,
       CASE WHEN snapshot_date IS NULL THEN 'REJECT_EMPTY'
            WHEN snapshot_date > DATE '2026-12-31' THEN 'REJECT_FUTURE'
            WHEN snapshot_date < DATE '2026-12-31' - INTERVAL 30 DAY THEN 'WARN_STALE'
            ELSE 'OK' END AS verdict
FROM (SELECT upload_batch_id, max(extracted_snapshot_date) AS snapshot_date FROM stock_counts GROUP BY 1)
"""


def stock_variance_log(stock: DataFrame) -> DataFrame:
    """Variance log rows for each staged stock material and date (verdict NORMAL)."""
    return stock.select(
        F.concat(F.lit("VAR_"), hash_id(F.col("bom_update"), F.col("snapshot_date").cast("string")))
        .alias("variance_id"),
        "bom_update", "snapshot_date", F.lit("NORMAL").alias("verdict"),
    )


STOCK_VARIANCE_LOG_SQL = """
SELECT 'VAR_' || md5(coalesce(trim(upper(bom_update), ' '), 'MISSING') || '|' ||
                     coalesce(trim(upper(CAST(snapshot_date AS VARCHAR)), ' '), 'MISSING')) AS variance_id,
       bom_update, snapshot_date, 'NORMAL' AS verdict
FROM stock_reset
"""


def unit_normalize(t: Tables) -> DataFrame:
    """Canonical unit of every free-text unit in the material master and the stock counts."""
    m = t.materials.select(F.lit("materials").alias("source"), F.col("bom_unit").alias("raw_unit"))
    s = t.stock_counts.select(F.lit("stock_counts").alias("source"), F.col("input_unit_code").alias("raw_unit"))
    return m.unionByName(s).groupBy("source", "raw_unit").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "source", "raw_unit", unit_code("raw_unit").alias("unit"), "n_rows",
    )


# Complete reference statements of the execution jobs.
SUPPLIER_FEEDBACK_APPLY_QUERY_SQL = SUPPLIER_FEEDBACK_APPLY_SQL
OVERDUE_JANITOR_QUERY_SQL = OVERDUE_JANITOR_SQL
ORPHANED_SUPPLY_QUERY_SQL = ORPHANED_SUPPLY_SQL
SUPPLIER_PORTAL_FEED_QUERY_SQL = SUPPLIER_PORTAL_FEED_SQL
ISSUANCE_CODE_RESOLVE_QUERY_SQL = ISSUANCE_CODE_RESOLVE_SQL
STOCK_BATCH_FINGERPRINT_QUERY_SQL = STOCK_BATCH_FINGERPRINT_SQL
STOCK_SNAPSHOT_CHECK_QUERY_SQL = STOCK_SNAPSHOT_CHECK_SQL
STOCK_VARIANCE_LOG_QUERY_SQL = chain(*BALANCE_STEPS, final=STOCK_VARIANCE_LOG_SQL)

