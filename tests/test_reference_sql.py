"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import pegboard.plans
import pegboard.streaming
from pegboard import jobs
from oracle import compare


def _reference_sql() -> dict[str, str]:
    found = {}
    for pkg in (pegboard.plans, pegboard.streaming):
        for m in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{m.name}")
            for name, value in vars(mod).items():
                if name.endswith("_QUERY_SQL") and isinstance(value, str):
                    found[name[: -len("_QUERY_SQL")].lower()] = value
    return found


SQL = _reference_sql()
JOBS = {
    name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
}
CHECKED = sorted(n for n in JOBS if n in SQL)


def test_most_jobs_have_reference_sql():
    assert len(CHECKED) >= 50


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("scale", ["sf0.001"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    ok, msg = compare(JOBS[name](spark, base), SQL[name], base)
    assert ok, f"{name} at {scale}: {msg}"


ODD_CHECKED = [
    "demand_lines", "fifo_pegging", "public_shortage", "private_shortage", "nightly_balancing",
    "line_upload_staging", "bom_batch_gate", "status_log_cascade", "status_completion_apply",
    "supplier_feedback_apply", "discrepancy_classify", "aggregated_sourcing_feed", "lrm_explode",
    "stock_reset", "order_latest_version", "duplicate_audit", "bom_dedup_repair",
    "coverage_by_group", "shortage_method_status", "purchase_decision_merge", "cart_issue_handover",
    "order_upload_apply", "supplier_delivery_performance", "sourcing_worklist", "order_readiness", "issuance_attribution",
    "issuance_consistency", "decision_merge_audit", "cancellation_impact", "po_document_totals", "supply_stack",
    "demand_change", "stockout_forecast", "supply_exceptions", "stock_count_variance", "order_draft",
    "tolerance_deviators", "pack_savings", "sourcing_feed_audit", "issuance_reach", "progress_review", "queue_backlog",
]


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    base = os.path.join(data_root, "..", "odd") if os.path.isdir(os.path.join(data_root, "..", "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no folder of odd rows next to the scale folders")
    ok, msg = compare(JOBS[name](spark, base), SQL[name], base)
    assert ok, f"{name} on odd rows: {msg}"
