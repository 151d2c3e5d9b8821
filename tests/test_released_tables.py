"""The tables that jobs release together: what has to hold between them after a run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pegboard import jobs
from pegboard.plans.balance import BalanceRun
from pegboard.sources.releases import Releases
from pegboard.sources.tables import Tables


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def releases(spark, tmp_path):
    return Releases(spark, str(tmp_path))


def active(rows, *keys) -> dict:
    return {tuple(r[k] for k in keys): r.n for r in rows.where("valid_to_ts IS NULL").groupBy(*keys).agg(F.count("*").alias("n")).collect()}


def test_duplicate_lines_are_expired(spark, base, releases):
    before = Tables(spark, base).order_boms
    plan = jobs.bom_dedup_repair(spark, base, releases)
    after = releases.read("order_boms")
    lines = active(after, "production_order_id", "bom_update")
    assert set(lines.values()) == {1} and lines.keys() == active(before, "production_order_id", "bom_update").keys()
    assert after.count() == before.count() and plan.where("action = 'KEEP'").count() == len(lines)


def test_batches_replace_lines(spark, base, releases):
    gate = jobs.bom_batch_gate(spark, base, releases)
    touched = {r[0] for r in releases.read("line_staging").select("production_order_id").distinct().collect()} - {None}
    lines = active(releases.read("order_boms"), "production_order_id", "bom_update")
    found = {(r.production_order_id, r.bom_update): 1 for r in gate.collect()}
    assert {k: n for k, n in lines.items() if k[0] in touched} == found
    untouched = {k: n for k, n in active(Tables(spark, base).order_boms, "production_order_id", "bom_update").items() if k[0] not in touched}
    assert {k: n for k, n in lines.items() if k[0] not in touched} == untouched
    assert {r.production_order_id for r in releases.read("order_states").collect()} == touched


def test_superseded_orders_are_closed(spark, base, releases):
    parents = {(r.production_order_id, r.vpo) for r in jobs.expire_superseded_orders(spark, base, releases).collect()}
    before = active(Tables(spark, base).prod_orders, "production_order_id", "vpo")
    assert active(releases.read("prod_orders"), "production_order_id", "vpo") == {k: n for k, n in before.items() if k not in parents}


def test_completions_reach_orders_and_reports(spark, base, releases):
    done = jobs.status_completion_apply(spark, base, releases)
    orders = releases.read("prod_orders").where("valid_to_ts IS NULL").select("production_order_id", "vpo", "completion_qty", "data_state")
    assert done.select(*orders.columns).subtract(orders).count() == 0
    assert releases.read("prod_orders").count() == Tables(spark, base).prod_orders.count()
    assert releases.read("status_logs").where("validation_status = 'PENDING'").count() == 0
    judged = Tables(spark, base).status_logs.where("validation_status = 'PENDING'").count()
    assert releases.read("run_summary").agg(F.sum("n_logs")).first()[0] == judged


def test_feedback_reaches_lines_and_is_marked(spark, base, releases):
    changed = jobs.supplier_feedback_apply(spark, base, releases)
    lines, before = releases.read("po_lines"), Tables(spark, base).po_lines
    assert lines.count() == before.count() and changed.subtract(lines.select(*changed.columns)).count() == 0
    kept = lines.join(changed, "po_line_id", "left_anti")
    assert kept.subtract(before).count() == 0
    newly = releases.read("supplier_feedback").where("feedback_status = 'APPLIED'").count() - Tables(spark, base).supplier_feedback.where("feedback_status = 'APPLIED'").count()
    assert newly >= changed.select("po_line_id").distinct().count() > 0


def test_overdue_lines_are_closed(spark, base, releases):
    overdue = {r.po_line_id for r in jobs.overdue_janitor(spark, base, releases).collect()}
    lines = {r.po_line_id: (r.status, r.is_active, r.closure_reason) for r in releases.read("po_lines").collect()}
    before = {r.po_line_id: (r.status, r.is_active, r.closure_reason) for r in Tables(spark, base).po_lines.collect()}
    assert overdue and lines == before | dict.fromkeys(overdue, ("ASSUMED_RECEIVED", False, "AUTO_JANITOR_OVERDUE"))


def test_rejected_quotes_have_a_reason(spark, base, releases):
    jobs.supplier_capacity_merge(spark, base, releases)
    known = {r.supplier_id for r in Tables(spark, base).suppliers.collect()}
    rejected = releases.read("rejected_quotes").collect()
    assert rejected and all(r.supplier_id not in known and r.reject_reason == ("UNKNOWN_SUPPLIER" if r.supplier_id else "MISSING_SUPPLIER_ID") for r in rejected)
