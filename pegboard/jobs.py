"""Ready-to-run jobs: each takes a SparkSession and the folder of the tables.

Every function reads the planning tables under ``base`` (one
``<name>.parquet`` per table) and returns the job's result DataFrame with the
documented columns; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegboard.operators.merge import merge_upsert
from pegboard.plans import (
    audits, balance, cancel, count_variance, coverage, demand, documents, execute, forecast, history, issuance_audits, masters,
    monitor, nightly, order_uploads, orders, procure, requisitions, reviews, status, uploads, worklist,
)
from pegboard.session import freeze, work_folder
from pegboard.streaming import queues
from pegboard.sources.releases import Releases
from pegboard.sources.tables import Tables


# Time stamped on versions that a job closes.
NOW = dt.datetime.combine(demand.DEFAULT_AS_OF, dt.time(), dt.timezone.utc)


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _release(spark: SparkSession, releases: Releases | None, result: str, tables: dict[str, DataFrame],
             parts: dict[tuple[str, str], DataFrame] | None = None) -> DataFrame:
    """Release all tables that a job changes together, in a new folder unless one is given, and return its ``result``."""
    releases = releases or Releases(spark, work_folder(spark, result))
    releases.publish(tables, parts)
    return releases.read(result)


# --- demand -----------------------------------------------------------------

def demand_lines(spark: SparkSession, base: str) -> DataFrame:
    """Material demand per active order line by completion and issuance methods."""
    return demand.demand_lines(_t(spark, base)).select(*demand.DEMAND_LINES_COLUMNS)


def issuance_replace(spark: SparkSession, base: str) -> DataFrame:
    """Issued-material state after each source's rows were replaced: latest synced row per issuance key."""
    t, releases = _t(spark, base), Releases(spark, work_folder(spark, "issuance"))
    demand.replace_issuance(t, releases)
    state = releases.read("issuance")
    return demand.issued_state(t) if state is None else state


# --- balancing --------------------------------------------------------------

def stock_reset(spark: SparkSession, base: str, releases: Releases | None = None) -> DataFrame:
    """Stock rebuilt from the latest stock-count batch, released with its variance log; fails if that has no usable row."""
    t = _t(spark, base)
    stock = freeze(balance.stock_reset_checked(t))
    log = {("variance_log", t.stock_counts.agg(F.max("uploaded_at").cast("string")).first()[0]): execute.stock_variance_log(stock)}
    return _release(spark, releases, "stock", {"stock": stock}, log)


def supply_stack(spark: SparkSession, base: str) -> DataFrame:
    """Public stock plus open public purchase lines due after the last count."""
    return balance.supply_stack(_t(spark, base))


def fifo_pegging(spark: SparkSession, base: str) -> DataFrame:
    """FIFO matching of public supply to public demand per material."""
    return balance.BalanceRun(_t(spark, base)).pegs


def public_shortage(spark: SparkSession, base: str) -> DataFrame:
    """Net shortage per public demand row after pegging."""
    run = balance.BalanceRun(_t(spark, base))
    return run.public.select(*balance.PUBLIC_SHORTAGE_COLUMNS)


def private_shortage(spark: SparkSession, base: str) -> DataFrame:
    """Net shortage of order-specific demand against its own purchase supply."""
    t = _t(spark, base)
    return balance.private_shortage(t, demand.demand_lines(t)).select(
        *balance.PRIVATE_SHORTAGE_COLUMNS
    )


def nightly_balancing(spark: SparkSession, base: str) -> DataFrame:
    """Purchase-request draft of the nightly run, released together with the run's other tables."""
    releases = Releases(spark, work_folder(spark, "nightly"))
    nightly.publish_run(balance.BalanceRun(_t(spark, base)), releases)
    return releases.read("purchase_drafts").select(*balance.DRAFT_COLUMNS)


def ledger_append(spark: SparkSession, base: str, releases: Releases | None = None) -> DataFrame:
    """The ledger after one run's rows were appended: every demand row with gross, allocated and net."""
    run = balance.BalanceRun(_t(spark, base))
    return _release(spark, releases, "ledger", {}, {nightly.ledger_part(run): run.ledger()}).select(*balance.LEDGER_COLUMNS)


def coverage_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Supply coverage and phantom demand per material group and demand method."""
    return coverage.coverage_by_group(balance.BalanceRun(_t(spark, base)).ledger())


def shortage_method_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether both demand methods agree on each short material."""
    return coverage.shortage_method_status(balance.BalanceRun(_t(spark, base)).ledger())


def sourcing_worklist(spark: SparkSession, base: str) -> DataFrame:
    """The buyers' worklist: shortages with the buyer's decisions, else the system's suggestions."""
    t = _t(spark, base)
    return worklist.sourcing_worklist(t, balance.BalanceRun(t).draft)


def order_readiness(spark: SparkSession, base: str) -> DataFrame:
    """Whether the materials of each production order are covered and arrive in time."""
    return worklist.order_readiness(balance.BalanceRun(_t(spark, base)))


def demand_change(spark: SparkSession, base: str) -> DataFrame:
    """Why each material's demand changed over the first half of 2026."""
    return forecast.demand_change(_t(spark, base))


def stockout_forecast(spark: SparkSession, base: str) -> DataFrame:
    """When each needed material runs out."""
    return forecast.stockout_forecast(balance.BalanceRun(_t(spark, base)))


def supply_exceptions(spark: SparkSession, base: str) -> DataFrame:
    """Open purchase lines that are not needed, too late or too large."""
    return forecast.supply_exceptions(balance.BalanceRun(_t(spark, base)))


def stock_count_variance(spark: SparkSession, base: str) -> DataFrame:
    """What must have been received between two stock counts, against what was promised."""
    return count_variance.stock_count_variance(_t(spark, base))


# --- issued material --------------------------------------------------------

def issuance_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Issued material against what its customer order requires in full, to find wrong bookings."""
    return issuance_audits.issuance_attribution(_t(spark, base))


def issuance_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Issued material that demand planning misses or counts several times."""
    t = _t(spark, base)
    return issuance_audits.issuance_consistency(t, demand.demand_lines(t))


# --- purchase documents -----------------------------------------------------

def decision_merge_audit(spark: SparkSession, base: str) -> DataFrame:
    """Whether buyers' decisions reached the requisitions; one row per check."""
    t = _t(spark, base)
    return requisitions.decision_merge_audit(t.purchase_decisions, t.requisitions)


def cancellation_impact(spark: SparkSession, base: str) -> DataFrame:
    """What is on order for customer orders with cancelled production."""
    return cancel.cancellation_impact(_t(spark, base))


def po_document_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals of all purchase-order documents, whichever way they came in."""
    return documents.po_document_totals(_t(spark, base))


# --- order views ------------------------------------------------------------

def ghost_by_vpo(spark: SparkSession, base: str) -> DataFrame:
    """Quantity already finished on closed orders of each customer order."""
    return orders.ghost_by_vpo(_t(spark, base))


def open_order_portal(spark: SparkSession, base: str) -> DataFrame:
    """Open production orders for the planners' portal."""
    return orders.open_order_portal(_t(spark, base))


def order_latest_version(spark: SparkSession, base: str) -> DataFrame:
    """Latest version per production order with version counts."""
    return orders.order_latest_version(_t(spark, base))


def expire_superseded_orders(spark: SparkSession, base: str, releases: Releases | None = None) -> DataFrame:
    """Active parent orders superseded by a re-issued child in the same customer order, released with the closed versions."""
    t = _t(spark, base)
    return _release(spark, releases, "superseded", {"superseded": orders.superseded_parents(t), "prod_orders": orders.expire_superseded(t, NOW)})


def system_state_by_vpo(spark: SparkSession, base: str) -> DataFrame:
    """System view per customer order key."""
    return orders.system_state_by_vpo(_t(spark, base))


# --- master data ------------------------------------------------------------

def family_template(spark: SparkSession, base: str) -> DataFrame:
    """Default attributes per material family."""
    return masters.family_template(_t(spark, base))


def owner_name_groups(spark: SparkSession, base: str) -> DataFrame:
    """Owner names grouped across case, spacing and diacritics."""
    return masters.owner_name_groups(_t(spark, base))


def supplier_master_merge(spark: SparkSession, base: str) -> DataFrame:
    """Supplier ids grouped by normalised name."""
    return masters.supplier_master_merge(_t(spark, base))


def min_price_per_material(spark: SparkSession, base: str) -> DataFrame:
    """Lowest positive quoted unit price per material."""
    return masters.min_price_per_material(_t(spark, base))


def supplier_capacity_merge(spark: SparkSession, base: str, releases: Releases | None = None) -> DataFrame:
    """Latest quote per (supplier, material) of known suppliers, released with the rejected quotes."""
    t = _t(spark, base)
    return _release(spark, releases, "supplier_capacity", {
        "supplier_capacity": masters.supplier_capacity(t), "rejected_quotes": masters.capacity_rejects(t)})


def supplier_options(spark: SparkSession, base: str) -> DataFrame:
    """Best supplier per material and the ordered option list."""
    t = _t(spark, base)
    return masters.supplier_options(masters.supplier_capacity(t)).select(
        *masters.SUPPLIER_OPTIONS_COLUMNS
    )


# --- audits -----------------------------------------------------------------

def tolerance_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Active BOM lines per tolerance value."""
    return audits.tolerance_distribution(_t(spark, base))


def tolerance_spread(spark: SparkSession, base: str) -> DataFrame:
    """Materials carrying several distinct tolerances."""
    return audits.tolerance_spread(_t(spark, base))


def tolerance_impact(spark: SparkSession, base: str) -> DataFrame:
    """Demand totals under own versus fixed 10 % tolerance, per method."""
    return audits.tolerance_impact(demand.demand_lines(_t(spark, base)))


def multi_order_materials(spark: SparkSession, base: str) -> DataFrame:
    """Materials needed by several production orders."""
    return audits.multi_order_materials(demand.demand_lines(_t(spark, base)))


def mode_group_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Active BOM lines by fulfillment mode and material group."""
    return audits.mode_group_distribution(_t(spark, base))


def duplicate_audit(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate keys per core table."""
    return audits.duplicate_audit(_t(spark, base))


def demand_issuance_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Demand pairs versus issuance pairs."""
    t = _t(spark, base)
    return audits.demand_issuance_coverage(demand.demand_lines(t), demand.issued_state(t))


def issuance_vs_demand(spark: SparkSession, base: str) -> DataFrame:
    """Per material, issued customer orders versus demanded ones."""
    t = _t(spark, base)
    return audits.issuance_vs_demand(demand.demand_lines(t), demand.issued_state(t))


def issuance_join_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Pairs whose several issued rows multiply demand rows."""
    t = _t(spark, base)
    return audits.issuance_join_fanout(t, demand.issued_state(t))


def supply_per_material(spark: SparkSession, base: str) -> DataFrame:
    """Stock, on-order supply and public demand per material."""
    t = _t(spark, base)
    return audits.supply_per_material(demand.demand_lines(t), balance.supply_stack(t))


def top_shortage_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Top three materials by summed public shortage above ten."""
    return audits.top_shortage_candidates(balance.BalanceRun(_t(spark, base)).public)


def rounding_waste(spark: SparkSession, base: str) -> DataFrame:
    """Rounding waste of per-order versus aggregated ordering."""
    return audits.rounding_waste(balance.BalanceRun(_t(spark, base)).shortages)


def snapshot_timing(spark: SparkSession, base: str) -> DataFrame:
    """Demand snapshot age against the newest order update."""
    return audits.snapshot_timing(_t(spark, base))


def sample_orders(spark: SparkSession, base: str) -> DataFrame:
    """Progress reports of sample orders."""
    return audits.sample_orders(_t(spark, base))


# --- procurement ------------------------------------------------------------

def bom_shortage_truth(spark: SparkSession, base: str) -> DataFrame:
    """Ground-truth shortage per material."""
    return procure.SourcingRun(_t(spark, base)).truth


def aggregated_sourcing_feed(spark: SparkSession, base: str) -> DataFrame:
    """One sourcing row per material with payload and mismatch status."""
    return procure.SourcingRun(_t(spark, base)).feed


def sourcing_order_qty(spark: SparkSession, base: str) -> DataFrame:
    """Order quantity per material with pack-size ceiling and lateness."""
    return procure.SourcingRun(_t(spark, base)).order_qty.select(*procure.SOURCING_ORDER_QTY_COLUMNS)


def lrm_explode(spark: SparkSession, base: str, releases: Releases | None = None) -> DataFrame:
    """Largest-remainder split of each material's order quantity, released with the rows that become requisitions."""
    split = freeze(procure.SourcingRun(_t(spark, base)).explode().select(*procure.LRM_EXPLODE_COLUMNS))
    return _release(spark, releases, "split", {"split": split, "requisition_staging": split.where("alloc_qty > 0")})


def lrm_conservation(spark: SparkSession, base: str) -> DataFrame:
    """Check that every material's split keeps its total."""
    return procure.lrm_conservation(procure.SourcingRun(_t(spark, base)).explode())


def aggregation_savings(spark: SparkSession, base: str) -> DataFrame:
    """Pieces saved by aggregated buying."""
    s = procure.SourcingRun(_t(spark, base))
    return procure.aggregation_savings(s.run, s.order_qty)


def moq_status(spark: SparkSession, base: str) -> DataFrame:
    """Order quantity against the best supplier's minimum order quantity."""
    return procure.moq_status(procure.SourcingRun(_t(spark, base)).order_qty)


def payload_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Consistency of each sourcing row's payload with its order list."""
    return procure.payload_integrity(procure.SourcingRun(_t(spark, base)).feed)


def po_header_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals per purchase-order document."""
    t = _t(spark, base)
    return procure.po_header_totals(t, masters.min_price_per_material(t))


def purchase_decision_merge(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts of the pending buyers' decisions, released with the changed requisitions and decisions."""
    t = _t(spark, base)
    releases = Releases(spark, work_folder(spark, "decisions"))
    outcomes = freeze(requisitions.decision_outcomes(t.purchase_decisions, t.suppliers, t.requisitions))
    releases.publish({
        "outcomes": outcomes,
        "requisitions": requisitions.merge_decisions(t.requisitions, outcomes),
        "purchase_decisions": requisitions.close_decisions(t.purchase_decisions, outcomes),
    })
    return releases.read("outcomes").select(*requisitions.DECISION_COLUMNS)


def cart_issue_handover(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the carts issued as purchase orders, released with headers, requisitions and tracking rows."""
    t = _t(spark, base)
    releases = Releases(spark, work_folder(spark, "carts"))
    lines = freeze(requisitions.issued_lines(t.requisitions))
    headers = requisitions.document_headers(lines)
    releases.publish({
        "document_lines": lines, "documents": headers,
        "requisitions": requisitions.consolidate_requisitions(t.requisitions, headers),
        "po_lines": requisitions.track_lines(t.po_lines, lines, demand.DEFAULT_AS_OF),
    })
    return releases.read("document_lines")


# --- uploads ----------------------------------------------------------------

def order_draft(spark: SparkSession, base: str) -> DataFrame:
    """The planners' uploaded orders, completed from the status sheet."""
    t = _t(spark, base)
    return order_uploads.order_drafts(t.order_uploads, t.external_status)


def order_upload_apply(spark: SparkSession, base: str) -> DataFrame:
    """Order versions made from the uploaded orders, released with the changed order table."""
    t = _t(spark, base)
    releases = Releases(spark, work_folder(spark, "orders"))
    versions = freeze(order_uploads.order_versions(t.order_uploads, t.prod_orders))
    releases.publish({"versions": versions, "prod_orders": order_uploads.apply_order_versions(t.prod_orders, versions)})
    return releases.read("versions")


def line_upload_staging(spark: SparkSession, base: str, releases: Releases | None = None) -> DataFrame:
    """Every uploaded BOM line cleaned, marked PASS or FAIL, and released as the staging table."""
    return _release(spark, releases, "line_staging", {"line_staging": uploads.staging(_t(spark, base))})


def bom_batch_gate(spark: SparkSession, base: str, releases: Releases | None = None) -> DataFrame:
    """Active lines of every order touched by upload batches, released with the changed line table, staging, skeletons and order states."""
    t = _t(spark, base)
    staged = freeze(uploads.staging(t))
    lines = freeze(uploads.batch_gate_lines(staged, t.materials))
    return _release(spark, releases, "active_lines", {
        "active_lines": lines, "line_staging": staged,
        "order_boms": uploads.apply_batch_gate(t.order_boms, staged, t.materials),
        "material_skeletons": uploads.material_skeletons(staged, t.materials),
        "order_states": uploads.order_release_state(staged, lines, t.order_boms),
    })


def material_skeletons(spark: SparkSession, base: str) -> DataFrame:
    """Placeholder master rows for unknown uploaded codes."""
    t = _t(spark, base)
    return uploads.material_skeletons(uploads.staging(t), t.materials)


def order_release_state(spark: SparkSession, base: str) -> DataFrame:
    """Release state of each order touched by uploads."""
    t = _t(spark, base)
    st = uploads.staging(t)
    return uploads.order_release_state(st, uploads.batch_gate_lines(st, t.materials), t.order_boms)


def bom_dedup_repair(spark: SparkSession, base: str, releases: Releases | None = None) -> DataFrame:
    """KEEP/EXPIRE plan for duplicate active BOM lines, released with the repaired line table."""
    lines = _t(spark, base).order_boms
    return _release(spark, releases, "repair_plan", {
        "repair_plan": uploads.dedup_repair_plan(lines), "order_boms": uploads.apply_dedup_repair(lines, NOW)})


# --- production status ------------------------------------------------------

def status_log_cascade(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of every pending progress report."""
    return status.judged(_t(spark, base)).select(*status.CASCADE_COLUMNS)


def status_completion_apply(spark: SparkSession, base: str, releases: Releases | None = None) -> DataFrame:
    """Active order rows updated by the passing progress reports, released with orders, reports and the run's summary."""
    t = _t(spark, base)
    judged = freeze(status.judged(t))
    updates = freeze(status.completion_updates(judged, t.prod_orders))
    return _release(spark, releases, "completions", {
        "completions": updates, "prod_orders": status.apply_completion(t.prod_orders, updates),
        "status_logs": status.mark_processed(t.status_logs, judged), "run_summary": status.run_summary(judged),
    }).select(*status.COMPLETION_COLUMNS)


def status_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts of one status run's outcomes."""
    return status.run_summary(status.judged(_t(spark, base)))


# --- execution --------------------------------------------------------------

def supplier_feedback_apply(spark: SparkSession, base: str, releases: Releases | None = None) -> DataFrame:
    """Latest pending supplier feedback applied to each tracked line, released with the lines and the marked feedback."""
    t = _t(spark, base)
    latest = execute.latest_pending_feedback(t.supplier_feedback)
    changed = freeze(execute.apply_feedback(t.po_lines, latest))
    return _release(spark, releases, "changed_lines", {
        "changed_lines": changed, "po_lines": execute.merge_feedback_into_lines(t.po_lines, changed),
        "supplier_feedback": execute.mark_feedback_applied(t.supplier_feedback, latest.join(changed, "po_line_id", "left_semi")),
    })


def supplier_delivery_performance(spark: SparkSession, base: str) -> DataFrame:
    """Punctuality, completeness and overdue lines per supplier."""
    return coverage.supplier_delivery_performance(_t(spark, base).po_lines)


def overdue_janitor(spark: SparkSession, base: str, releases: Releases | None = None) -> DataFrame:
    """Active lines at least seven days past their effective date, released with the lines closed."""
    lines = _t(spark, base).po_lines
    overdue = freeze(execute.overdue_janitor(lines))
    closed = merge_upsert(lines, overdue.drop("effective_date"), ["po_line_id"])
    return _release(spark, releases, "overdue_lines", {"overdue_lines": overdue, "po_lines": closed})


def orphaned_supply(spark: SparkSession, base: str) -> DataFrame:
    """Open purchase lines of customer orders with a cancelled production order."""
    return execute.orphaned_supply(_t(spark, base))


def supplier_portal_feed(spark: SparkSession, base: str) -> DataFrame:
    """Active purchase lines for the supplier portal."""
    return execute.supplier_portal_feed(_t(spark, base))


def issuance_code_resolve(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse feed codes resolved to material codes."""
    return execute.issuance_code_resolve(_t(spark, base))


def stock_batch_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of each stock-count batch."""
    return execute.stock_batch_fingerprint(_t(spark, base))


def stock_snapshot_check(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot-date verdict per stock-count batch."""
    return execute.stock_snapshot_check(_t(spark, base))


def stock_variance_log(spark: SparkSession, base: str) -> DataFrame:
    """Variance log after the stock was reset from the latest count."""
    releases = Releases(spark, work_folder(spark, "variance"))
    stock_reset(spark, base, releases)
    return releases.read("variance_log")


def unit_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Canonical units of the material master and the stock counts."""
    return execute.unit_normalize(_t(spark, base))


# --- discrepancy monitor ----------------------------------------------------

def external_rows_clean(spark: SparkSession, base: str) -> DataFrame:
    """Normalised customer-service status sheet rows."""
    return monitor.external_rows_clean(_t(spark, base).external_status)


def discrepancy_classify(spark: SparkSession, base: str) -> DataFrame:
    """Classified discrepancies between the status sheet and the system."""
    return monitor.discrepancies(_t(spark, base))


def _sheet_time(t: Tables):
    return t.external_status.agg(F.max("read_at")).first()[0]


def alert_merge(spark: SparkSession, base: str) -> DataFrame:
    """Alert log after two monitor runs four days apart over the same sheet: the
    first run inserts every discrepancy, the second ages and escalates them."""
    t = _t(spark, base)
    now = _sheet_time(t)
    found = freeze(monitor.discrepancies(t))
    first = monitor.merge_alerts(monitor.empty_alert_log(spark), found, now)
    return monitor.merge_alerts(first, found, now + dt.timedelta(days=4))


def alert_autoresolve(spark: SparkSession, base: str) -> DataFrame:
    """Alerts of the sheet's monitor run, auto-resolved one day later against the
    system after the pending progress reports have been applied."""
    t = _t(spark, base)
    now = _sheet_time(t)
    log = monitor.merge_alerts(monitor.empty_alert_log(spark), monitor.discrepancies(t), now)
    updates = status.completion_updates(status.judged(t), t.prod_orders)
    later = t.with_frames(prod_orders=freeze(status.apply_completion(t.prod_orders, updates)))
    clean = monitor.external_rows_clean(later.external_status)
    return monitor.autoresolve_alerts(
        log, monitor.discrepancies(later, clean), clean, monitor.monitor_state(later),
        now + dt.timedelta(days=1),
    )


# --- run statistics ---------------------------------------------------------

def daily_run_stats(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of the nightly run at the default as-of date."""
    return history.RunHistory(_t(spark, base), [demand.DEFAULT_AS_OF]).stats()


# --- streams ----------------------------------------------------------------

def status_queue_stream(spark: SparkSession, base: str) -> DataFrame:
    """Progress-report queue drained as a stream; completion updates of all reports."""
    t = _t(spark, base)
    return queues.drain_status_queue(
        spark, base, "status_logs.parquet", t.prod_orders, work_folder(spark, "status-queue")
    )


def feedback_queue_stream(spark: SparkSession, base: str, releases: Releases | None = None) -> DataFrame:
    """Supplier feedback applied micro-batch by micro-batch; changed lines, released with the tracked lines."""
    t = _t(spark, base)
    changed = freeze(queues.stream_feedback(
        spark, base, "supplier_feedback.parquet", t.po_lines, work_folder(spark, "feedback-queue")
    ))
    return _release(spark, releases, "changed_lines", {
        "changed_lines": changed, "po_lines": execute.merge_feedback_into_lines(t.po_lines, changed)})


def latest_log_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Latest progress report per order over a stream, however late reports arrive."""
    return queues.latest_report_per_order(
        spark, base, "status_logs.parquet", work_folder(spark, "latest-log")
    )


# --- reviews ----------------------------------------------------------------

def tolerance_deviators(spark: SparkSession, base: str) -> DataFrame:
    """The thirty materials and tolerances that differ most from a fixed 10 % tolerance."""
    return reviews.tolerance_deviators(demand.demand_lines(_t(spark, base)))


def pack_savings(spark: SparkSession, base: str) -> DataFrame:
    """Pieces saved by ordering each material once in full packs."""
    return reviews.pack_savings(balance.BalanceRun(_t(spark, base)))


def sourcing_feed_audit(spark: SparkSession, base: str) -> DataFrame:
    """Whether the aggregated sourcing feed agrees with the shortages behind it."""
    return reviews.sourcing_feed_audit(procure.SourcingRun(_t(spark, base)))


def issuance_reach(spark: SparkSession, base: str) -> DataFrame:
    """What each warehouse source has issued, and the demand that it misses."""
    t = _t(spark, base)
    return reviews.issuance_reach(t, demand.demand_lines(t))


def progress_review(spark: SparkSession, base: str) -> DataFrame:
    """Reported progress of open orders, with what needs a look."""
    return reviews.progress_review(_t(spark, base))


def queue_backlog(spark: SparkSession, base: str) -> DataFrame:
    """How much waits in each queue, by how long it has waited."""
    return reviews.queue_backlog(_t(spark, base))
