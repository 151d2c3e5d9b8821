"""Joint releases, order uploads, buyers' decisions, issued carts and coverage on small hand-built tables.

Expected values are worked out by hand. All ids, names and quantities are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pegboard.plans import coverage, order_uploads, requisitions
from pegboard.sources.releases import Releases

T = [dt.datetime(2026, 5, day) for day in range(1, 10)]
REQUISITION = (
    "requisition_id string, cart_id string, supplier_id string, bom_update string, vpo string, fulfillment_mode string, "
    "qty_approved double, final_unit_price double, requested_delivery_date date, date_code string, "
    "consolidation_status string, updated_at timestamp"
)
DECISION = (
    "decision_id string, requisition_id string, demand_id string, supplier_id string, bom_update string, vpo string, "
    "fulfillment_mode string, qty_to_approve double, final_unit_price double, requested_delivery_date date, "
    "date_code string, pic string, validation_status string, updated_by string, updated_at timestamp"
)


def test_failed_release_leaves_the_last_one_visible(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    assert releases.read("draft") is None
    one, two = spark.range(1), spark.range(2)
    releases.publish({"draft": one}, {("ledger", "2026-01-01"): one})
    failing = spark.range(3).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        releases.publish({"draft": two, "stats": failing})
    assert releases.read("draft").count() == 1 and releases.read("stats") is None

    releases.publish({"draft": two}, {("ledger", "2026-01-02"): two})
    assert releases.read("draft").count() == 2 and releases.read("ledger").count() == 3
    releases.publish({}, {("ledger", "2026-01-02"): one})
    assert releases.read("ledger").count() == 2
    releases.publish({}, keep=lambda table, part: part != "2026-01-01")
    assert releases.read("ledger").count() == 1 and releases.read("draft").count() == 2


@pytest.mark.parametrize("typed, date", [
    (" 2025-07-01T00:00:00.000Z", dt.date(2025, 7, 1)), ("01-JUL-2025\t", dt.date(2025, 7, 1)), ("02/07/2025", dt.date(2025, 7, 2)),
    ("2025-02-30", None), ("31-Feb-2025", None), ("01-Foo-2025", None), ("7/1/2025", None), ("TBD", None), ("", None), (None, None),
])
def test_typed_dates(spark, typed, date):
    assert spark.createDataFrame([(typed,)], "d string").select(order_uploads.typed_date("d")).first()[0] == date


def test_uploaded_orders_carry_finished_quantities(spark):
    columns = ["upload_id", "production_order_id", "vpo", "customer", "sku_code", "received_vpo_date", "request_factory_finished_date",
               "work_in_process_start_date", "finished_goods_order_qty", "completion_qty", "uploaded_at"]
    row = lambda upload, order, qty, done, at: (upload, order, "V", "C", "S", "2026-05-01", "N/A", None, qty, done, at)
    rows = [row("U1", "A", "1,000", None, T[1]), row("U1", "A", "1,000", None, T[1]), row("U2", "A", "1,000", "0", T[2]),
            row("U3", "A", "x", "-", T[3]), row("U4", " ", "5", None, T[1]), row("U5", "B", "0", None, T[1])]
    uploads = spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp' if c == 'uploaded_at' else 'string'}" for c in columns))
    orders = spark.createDataFrame(
        [("A", 250.0, T[0], None), ("A", 100.0, T[0], None), ("A", 900.0, T[0], T[1]), ("C", 7.0, T[0], None)],
        "production_order_id string, completion_qty double, valid_from_ts timestamp, valid_to_ts timestamp")
    versions = order_uploads.order_versions(uploads, orders)
    got = {r.upload_id: (r.finished_goods_order_qty, r.completion_qty, r.completion_percent, r.valid_to_ts) for r in versions.collect()}
    assert got == {"U1": (1000.0, 250.0, 0.25, T[2]), "U2": (1000.0, 0.0, 0.0, T[3]), "U3": (None, 0.0, None, None),
                   "U5": (0.0, 0.0, None, None)}
    after = order_uploads.apply_order_versions(orders, versions).filter("valid_to_ts IS NULL")
    assert sorted((r.production_order_id, r.completion_qty) for r in after.collect()) == [("A", 0.0), ("B", 0.0), ("C", 7.0)]


def test_latest_decision_counts_and_none_stays_pending(spark):
    row = lambda d, r, supplier, qty, at, state="PENDING": (
        d, r, "D", supplier, "M", None, "PUBLIC", qty, None, None, None, None, state, "buyer", at)
    decisions = spark.createDataFrame([
        row("D1", "R1", "S1", 5.0, T[1]), row("D2", "R1", "S1", 7.0, T[2]), row("D3", "R2", "S1", 5.0, T[1]),
        row("D4", "R2", "S1", 0.0, T[2]), row("D5", "R3", "unknown", 5.0, T[1]), row("D6", "R4", "S1", 3.0, T[1]),
        row("D7", "R5", "S1", 3.0, T[1], "PROCESSED"),
    ], DECISION)
    suppliers = spark.createDataFrame([("S1",), ("S1",)], "supplier_id string")
    old = spark.createDataFrame([("R1", "K", "S9", "M", "V", "PUBLIC", 1.0, 2.0, None, "x", "CONSOLIDATED", T[0]),
                                 ("R2", "K", "S9", "M", "V", "PUBLIC", 1.0, 2.0, None, "x", "CONSOLIDATED", T[0])], REQUISITION)
    outcomes = requisitions.decision_outcomes(decisions, suppliers, old)
    assert {r.requisition_id: (r.decision_id, r.verdict) for r in outcomes.collect()} == {
        "R1": ("D2", "UPDATED"), "R2": ("D4", "BAD_QUANTITY"), "R3": ("D5", "UNKNOWN_SUPPLIER"), "R4": ("D6", "INSERTED")}
    merged = {r.requisition_id: (r.qty_approved, r.final_unit_price, r.consolidation_status)
              for r in requisitions.merge_decisions(old, outcomes).collect()}
    assert merged == {"R1": (7.0, None, "OPEN"), "R2": (1.0, 2.0, "CONSOLIDATED"), "R4": (3.0, None, "OPEN")}
    closed = requisitions.close_decisions(decisions, outcomes)
    assert {r.decision_id: (r.validation_status, r.error_reason) for r in closed.collect()} == {
        "D1": ("ERROR", "SUPERSEDED"), "D2": ("PROCESSED", None), "D3": ("ERROR", "SUPERSEDED"), "D4": ("ERROR", "BAD_QUANTITY"),
        "D5": ("ERROR", "UNKNOWN_SUPPLIER"), "D6": ("PROCESSED", None), "D7": ("PROCESSED", None)}
    assert requisitions.decision_outcomes(closed, suppliers, old).isEmpty()


def test_only_open_carts_of_one_supplier_are_issued_once(spark):
    row = lambda r, cart, supplier, qty, code, state="OPEN": (
        r, cart, supplier, "M", None, "PUBLIC", qty, 2.0, dt.date(2026, 6, int(qty)), code, state, T[0])
    rows = spark.createDataFrame([
        row("R1", "K1", "S1", 3.0, " "), row("R2", "K1", "S1", 4.0, None), row("R3", "K1", "S1", 5.0, " a "),
        row("R4", "K2", "S1", 1.0, None), row("R5", "K2", "S2", 1.0, None), row("R6", "K3", "S1", 1.0, None),
        row("R7", "K3", "S1", 1.0, None, "CONSOLIDATED"), row("R8", None, "S1", 1.0, None),
    ], REQUISITION)
    lines = requisitions.issued_lines(rows)
    got = sorted((r.cart_id, r.line_number, r.date_code, r.order_qty, r.line_total, r.final_requested_delivery_date.day)
                 for r in lines.collect())
    assert got == [("K1", 1, None, 7.0, 14.0, 3), ("K1", 2, "a", 5.0, 10.0, 5)]
    headers = requisitions.document_headers(lines)
    assert [(r.line_count, r.total_amount) for r in headers.collect()] == [(2, 24.0)]
    after = requisitions.consolidate_requisitions(rows, headers)
    assert {r.requisition_id for r in after.filter("po_document_id IS NOT NULL").collect()} == {"R1", "R2", "R3"}
    assert requisitions.issued_lines(after).isEmpty()
    tracked = spark.createDataFrame([("P1", "ISSUED")], "po_line_id string, status string")
    once = requisitions.track_lines(tracked, lines, T[1])
    assert once.count() == 3 and requisitions.track_lines(once, lines, T[1]).count() == 3


def test_phantom_and_divergent_shortages(spark):
    ledger = spark.createDataFrame([
        ("A", 10.0, 0.0, 2.0, 8.0), ("B", 10.0, 9.0, 0.0, 10.0), ("C", 10.0, 5.0, 0.0, 10.0), ("D", 10.0, 5.0, 10.0, 0.0),
        ("E", None, None, None, 1.0),
    ], "bom_update string, completion_gross double, issuance_gross double, allocated_qty double, net_shortage_qty double")
    got = {r.bom_update: (r.method_delta, r.method_status) for r in coverage.shortage_method_status(ledger).collect()}
    assert got == {"A": (10.0, "PHANTOM"), "B": (1.0, "ALIGNED"), "C": (5.0, "DIVERGENT"), "E": (0.0, "ALIGNED")}
