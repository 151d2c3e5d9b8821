"""Cancellation, resolution and purchase-order steps on small hand-built tables.

Every expected value is worked out by hand or by a brute-force Python version
of the rule; the rows include odd cases (padding, case, NULLs, repeats).
Names, ids and e-mail addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from pegboard.operators.numbering import number_within
from pegboard.plans import cancel, purchase, resolve

NOW = dt.datetime(2026, 6, 1, 12, 0, 0)
ORDER_SCHEMA = (
    "production_order_id string, vpo string, customer string, sku_code string, data_state string, "
    "finished_goods_order_qty double, completion_qty double, completion_percent double, "
    "request_factory_finished_date date, cancellation_reason string, cancelled_at timestamp, "
    "updated_by string, updated_at timestamp, valid_from_ts timestamp, valid_to_ts timestamp"
)


def _orders(spark):
    t = dt.datetime(2026, 5, 1)
    rows = [
        ("V1-01", "V1", "C", "S", "PROCESSING", 100.0, 40.0, 0.4, dt.date(2026, 7, 1), None, None, "u", t, t, None),
        ("V1-02", "V1", "C", "S", "released ", 50.0, 0.0, 0.0, dt.date(2026, 7, 2), None, None, "u", t, t, None),
        ("V2-01", "V2", "C", "S", "COMPLETED", 10.0, 10.0, 1.0, dt.date(2026, 7, 3), None, None, "u", t, t, None),
        ("V3-01", "V3", "C", "S", "PROCESSING", 0.0, 0.0, None, dt.date(2026, 7, 4), None, None, "u", t, t, None),
        # expired version only: the order is withdrawn
        ("V4-01", "V4", "C", "S", "PROCESSING", 5.0, 0.0, 0.0, dt.date(2026, 7, 5), None, None, "u", t, t,
         dt.datetime(2026, 5, 2)),
    ]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def _po_lines(spark):
    return spark.createDataFrame(
        [("L1", "V1", "PRIVATE", True), ("L2", "V1", "PUBLIC", True), ("L3", "V1", "PUBLIC", False),
         ("L4", None, "PUBLIC", True)],
        "po_line_id string, vpo string, fulfillment_mode string, is_active boolean",
    )


def test_number_within_equals_row_number(spark):
    rnd = random.Random(7)
    rows = [(f"D{rnd.choice([0, 0, 0, 0, 1, 2])}", f"M{i:04d}") for i in range(400)]
    rows += [(None, f"N{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "doc string, code string")
    got = {(r.doc, r.code): r.line_number for r in number_within(df, ["doc"], ["code"], partitions=7).collect()}
    want = {}
    for doc in {d for d, _ in rows}:
        for k, code in enumerate(sorted(c for d, c in rows if d == doc), start=1):
            want[(doc, code)] = k
    assert got == want


def _requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id string, production_order_id string, final_completion_qty double, "
              "cancellation_reason string, requested_by string, requested_at timestamp")


def test_cancellation_verdicts_in_request_order(spark):
    t = dt.datetime(2026, 5, 30)
    req = _requests(spark, [
        ("r1", "V1-01", 45.0, "CUSTOMER_CANCELLED", "a@example.com", t),
        ("r2", " v1-01 ", 45.0, "OTHER", "a@example.com", t + dt.timedelta(minutes=1)),
        ("r3", "V2-01", 10.0, "OTHER", "a@example.com", t),
        ("r4", "V1-02", 0.0, "BORED", "a@example.com", t),
        ("r5", "V1-02", 56.0, "OTHER", "a@example.com", t + dt.timedelta(minutes=1)),
        ("r6", "V1-02", None, "OTHER", "a@example.com", t + dt.timedelta(minutes=2)),
        ("r7", "NOPE", 1.0, "OTHER", "a@example.com", t),
        ("r8", "V4-01", 1.0, "OTHER", "a@example.com", t),
        ("r9", "V3-01", 0.0, "OTHER", "a@example.com", t),
    ])
    v = {r.request_id: r for r in cancel.judge_cancellations(req, _orders(spark), _po_lines(spark), NOW).collect()}
    assert v["r1"].code == "CANCELLED" and v["r1"].status == "SUCCESS"
    assert v["r1"].percent_at_cancel == 45.0
    assert (v["r1"].active_po_lines, v["r1"].private_po_lines) == (2, 1)
    assert v["r1"].warnings == ["QTY_VARIANCE", "PRIVATE_DEAD_STOCK", "ACTIVE_PO_LINES"]
    assert v["r2"].code == "INVALID_STATE" and v["r2"].previous_state == "CANCELLED"
    assert v["r3"].code == "INVALID_STATE" and v["r3"].previous_state == "COMPLETED"
    assert v["r4"].code == "INVALID_REASON"
    assert v["r5"].code == "INVALID_QTY" and v["r5"].final_qty == 56.0
    assert v["r6"].code == "INVALID_QTY"
    assert v["r7"].code == "ORDER_NOT_FOUND" and v["r7"].vpo is None
    assert v["r8"].code == "ORDER_NOT_FOUND"
    assert v["r9"].code == "CANCELLED" and v["r9"].percent_at_cancel is None and v["r9"].warnings == []


def test_cancellation_updates_only_the_active_versions(spark):
    t = dt.datetime(2026, 5, 30)
    orders = _orders(spark)
    req = _requests(spark, [("r1", "V1-01", 45.0, "OTHER", "a@example.com", t)])
    v = cancel.judge_cancellations(req, orders, _po_lines(spark), NOW)
    out = {r.production_order_id: r for r in cancel.apply_cancellations(orders, v, NOW).collect()}
    assert out["V1-01"].data_state == "CANCELLED" and out["V1-01"].completion_qty == 45.0
    assert abs(out["V1-01"].completion_percent - 0.45) < 1e-12
    assert out["V1-01"].updated_by == "CANCEL:a@example.com" and out["V1-01"].cancelled_at == NOW
    assert out["V1-02"].data_state == "released "
    assert orders.count() == len(out)


def _decisions(spark, rows):
    return spark.createDataFrame(
        rows, "alert_id string, vpo string, production_order_id string, is_multi_order boolean, accept_cs boolean, "
              "override_qty double, override_date date, cs_order_qty double, cs_confirmed_ffd date, "
              "resolution_note string, resolution_status string")


def test_resolution_builder_blocks_ambiguous_rows(spark):
    d = _decisions(spark, [
        ("A1", "V1", "V1-01", True, True, None, None, 90.0, dt.date(2026, 8, 1), None, None),
        ("A2", "V1", "V1-01", True, False, 5.0, None, None, None, None, None),
        ("A3", "V1", "V1-01", True, False, None, dt.date(2026, 8, 2), None, None, None, None),
        ("A4", "V2", "V2-01", False, True, None, None, 12.0, None, None, None),
        ("A5", "V2", "V2-01", False, False, None, None, None, None, None, None),
        ("A6", "V2", "V2-01", False, True, None, None, 12.0, None, None, "SUBMITTED 1 June"),
    ])
    got = {r.alert_id: r for r in resolve.build_resolutions(d, "p@example.com", NOW).collect()}
    assert set(got) == {"A3", "A4"}
    assert got["A3"].resolution_source == "OVERRIDE" and got["A3"].target_order_qty is None
    assert got["A4"].resolution_source == "ACCEPT_CS" and got["A4"].target_order_qty == 12.0
    assert got["A4"].resolution_note == "Accepted CS View"


def test_resolutions_validate_and_apply(spark):
    orders = _orders(spark)
    staged = spark.createDataFrame([
        Row(resolution_id="R1", alert_id="A1", vpo="v1 ", production_order_id="V1-01", target_order_qty=120.0,
            target_ffd=dt.date(2026, 9, 1), resolution_note="n", resolved_by="p", is_multi_order=False,
            resolution_source="OVERRIDE", validation_status="PENDING", created_at=NOW),
        Row(resolution_id="R2", alert_id="A2", vpo="V1", production_order_id="V1-02", target_order_qty=-1.0,
            target_ffd=None, resolution_note="n", resolved_by="p", is_multi_order=False,
            resolution_source="OVERRIDE", validation_status="PENDING", created_at=NOW),
        Row(resolution_id="R3", alert_id="A3", vpo="V1", production_order_id=None, target_order_qty=None,
            target_ffd=dt.date(2026, 9, 1), resolution_note="n", resolved_by="p", is_multi_order=True,
            resolution_source="OVERRIDE", validation_status="PENDING", created_at=NOW),
        Row(resolution_id="R4", alert_id="A4", vpo="V2", production_order_id="V2-01", target_order_qty=None,
            target_ffd=dt.date(2023, 12, 31), resolution_note="n", resolved_by="p", is_multi_order=False,
            resolution_source="OVERRIDE", validation_status="PENDING", created_at=NOW),
        Row(resolution_id="R5", alert_id="A5", vpo="V2", production_order_id="V2-01", target_order_qty=11.0,
            target_ffd=dt.date(2026, 9, 9), resolution_note="n", resolved_by="p", is_multi_order=False,
            resolution_source="ACCEPT_CS", validation_status="PENDING", created_at=NOW),
    ])
    v = resolve.validate_resolutions(staged, orders)
    checks = {r.resolution_id: r for r in v.collect()}
    assert checks["R1"].check_result == "VALID" and checks["R1"].order_count == 2
    assert checks["R2"].check_result == "QUANTITY_NEGATIVE"
    assert checks["R3"].check_result == "ORDER_ID_NEEDED"
    assert checks["R4"].check_result == "DATE_TOO_EARLY"
    new = {r.production_order_id: r for r in resolve.apply_to_orders(orders, v, NOW).collect()}
    assert new["V1-01"].finished_goods_order_qty == 120.0
    assert new["V1-01"].request_factory_finished_date == dt.date(2026, 9, 1)
    assert new["V1-01"].updated_by == "CS_RES_QTY:p"
    # a completed order takes the quantity but keeps its date
    assert new["V2-01"].finished_goods_order_qty == 11.0
    assert new["V2-01"].request_factory_finished_date == dt.date(2026, 7, 3)
    assert new["V1-02"].finished_goods_order_qty == 50.0
    log = spark.createDataFrame(
        [("A1", "OPEN", None, None, None), ("A2", "OPEN", None, None, None), ("A9", "OPEN", None, None, None)],
        "alert_id string, status string, resolved_at timestamp, resolution string, note string")
    closed = {r.alert_id: r for r in resolve.close_alerts(log, v, NOW).collect()}
    assert closed["A1"].status == "RESOLVED" and closed["A1"].resolution == "OVERRIDE"
    assert closed["A2"].status == "OPEN" and closed["A9"].status == "OPEN"


REQ_SCHEMA = (
    "pr_final_id string, supplier_id string, supplier_name string, bom_update string, fulfillment_mode string, "
    "vpo string, qty_approved double, final_unit_price double, requested_delivery_date date, date_code string, "
    "pic string, consolidation_status string, updated_by string, updated_at timestamp"
)


def test_consolidation_groups_lines_and_refuses_mixed_carts(spark):
    d = dt.date(2026, 7, 1)
    reqs = spark.createDataFrame([
        ("P1", "S1", "Acme", "M1", "PUBLIC", "V1", 10.0, 2.0, d, None, "x", "OPEN", None, NOW),
        ("P2", "S1", "Acme", "M1", "PUBLIC", "V1", 5.0, 2.0, d + dt.timedelta(days=3), " ", "x", "OPEN", None, NOW),
        ("P3", "S1", "Acme", "M2", "PUBLIC", "V1", 1.0, 3.0, d, "DC1", "x", "OPEN", None, NOW),
        ("P4", "S1", "Acme", "M1", "PUBLIC", None, 4.0, 2.0, d, None, "x", "OPEN", None, NOW),
        ("P5", "S2", "Beta", "M1", "PUBLIC", "V1", 4.0, 2.0, d, None, "x", "OPEN", None, NOW),
        ("P6", "S2", "Beta", "M3", "PUBLIC", "V1", 4.0, 2.0, d, None, "x", "CONSOLIDATED", None, NOW),
    ], REQ_SCHEMA)
    carts = spark.createDataFrame(
        [("c1", "P1", "S1", "b"), ("c1", "P2", "S1", "b"), ("c1", "P3", "S1", "b"), ("c1", "P4", "S1", "b"),
         ("c2", "P5", "S2", "b"), ("c2", "P6", "S2", "b"), ("c3", "P5", "S1", "b")],
        "cart_id string, pr_final_id string, target_supplier_id string, buyer string")
    suppliers = spark.createDataFrame([("S1", "ACME Ltd")], "supplier_id string, supplier_name string")
    c = purchase.consolidate(reqs, carts, suppliers, d, NOW)
    results = {r.cart_id: r.result for r in c.carts.collect()}
    assert results["c1"] == "CONSOLIDATED"
    assert results["c2"].startswith("REJECTED") and results["c3"].startswith("REJECTED")
    lines = sorted((r.vpo or "", r.bom_update, r.order_qty, r.line_number, r.date_code)
                   for r in purchase.consolidated_document_lines(c).collect())
    assert lines == [("", "M1", 4.0, 1, None), ("V1", "M1", 15.0, 2, None), ("V1", "M2", 1.0, 3, "DC1")]
    (h,) = c.headers.collect()
    assert h.total_amount == 4 * 2 + 15 * 2 + 3.0 and h.line_count == 3
    assert h.po_due_date == d and h.supplier_name == "ACME Ltd" and h.po_status == "DRAFT"
    status = {r.pr_final_id: r.consolidation_status for r in c.requisitions.collect()}
    assert status == {"P1": "CONSOLIDATED", "P2": "CONSOLIDATED", "P3": "CONSOLIDATED", "P4": "CONSOLIDATED",
                      "P5": "OPEN", "P6": "CONSOLIDATED"}
    assert c.links.count() == 4
    again = purchase.consolidate(reqs, carts, suppliers, d, NOW, existing_headers=c.headers)
    assert {r.cart_id: r.result for r in again.carts.collect()}["c1"] == "EXISTS"
    assert again.lines.count() == 0


UPLOAD_SCHEMA = (
    "session_id string, row_number int, bom_update string, supplier_name string, order_qty double, "
    "unit_price double, pic string, final_requested_delivery_date date, agreed_delivery_date date, "
    "current_eta date, confirmed_qty double, loaded_qty double, vpo string, po_line_note string, "
    "legacy_po_ref string, original_order_date date, uploaded_at timestamp, uploaded_by string"
)


def _masters(spark):
    materials = spark.createDataFrame(
        [("M1", "ACTIVE", "Bao Bì", "Ann"), ("M2", "ACTIVE", "Chì", "Bob"), ("M3", "INACTIVE", "Chì", "Bob")],
        "bom_update string, bom_status string, main_group string, pic string")
    suppliers = spark.createDataFrame(
        [("S2", "Acme "), ("S1", "acme"), ("S3", "Beta")], "supplier_id string, supplier_name string")
    return materials, suppliers


def test_direct_upload_rules_in_order(spark):
    materials, suppliers = _masters(spark)
    up = dt.datetime(2026, 6, 1, 9)
    eta = dt.date(2026, 6, 20)
    rows = [
        ("s", 1, " M1 ", "ACME", 5.0, 1.0, "ann", None, None, eta, None, None, None, None, None, None, up, "u"),
        ("s", 2, "M3", "ACME", 5.0, 1.0, "ann", None, None, eta, None, None, None, None, None, None, up, "u"),
        ("s", 3, "M2", "Nobody", 5.0, 1.0, "ann", None, None, eta, None, None, None, None, None, None, up, "u"),
        ("s", 4, "M2", "beta", 0.0, 1.0, "ann", None, None, eta, None, None, None, None, None, None, up, "u"),
        ("s", 5, "M2", "beta", 1.0, -1.0, "ann", None, None, eta, None, None, None, None, None, None, up, "u"),
        ("s", 6, "M2", "beta", 1.0, None, " ", None, None, eta, None, None, None, None, None, None, up, "u"),
        ("s", 7, "M2", "beta", 1.0, None, "bob", None, None, None, None, None, None, None, None, None, up, "u"),
        ("s", 8, "M2", "beta", 1.0, None, "bob", dt.date(2026, 5, 25), None, None, None, None, None, None, None,
         None, up, "u"),
        ("s", 9, "M2", "beta", 2.0, None, "bob", None, dt.date(2026, 6, 9), None, 2.0, None, "", None, None,
         None, up, "u"),
        ("s", 10, "M2", "beta", 2.0, 3.0, "bob", None, None, eta, None, 1.0, "V9", None, None, None, up, "u"),
    ]
    staged = spark.createDataFrame(rows, UPLOAD_SCHEMA)
    docs = purchase.inject_purchase_orders(staged, materials, suppliers, None, NOW)
    rep = {r.row_number: r for r in docs.report.collect()}
    assert rep[1].validation_status == "COMMITTED" and rep[1].resolved_supplier_id == "S1"
    assert rep[1].derived_fulfillment_mode == "PRIVATE" and rep[1].derived_status == "ISSUED"
    assert rep[2].error_message == "UNKNOWN_MATERIAL"
    assert rep[3].error_message == "UNKNOWN_SUPPLIER"
    assert rep[4].error_message == "QUANTITY_NOT_POSITIVE"
    assert rep[5].error_message == "PRICE_NEGATIVE"
    assert rep[6].error_message == "NO_OWNER"
    assert rep[7].error_message == "NO_DATE"
    assert rep[8].error_message == "DATES_PAST"
    assert rep[9].derived_status == "CONFIRMED" and rep[10].derived_status == "IN_TRANSIT"
    track = {r.po_line_id: r for r in docs.tracking.collect()}
    assert len(track) == 3
    assert {r.vpo for r in track.values()} == {"GENERAL_STOCK", "V9"}
    heads = {r.supplier_id: r for r in docs.headers.collect()}
    assert heads["S3"].line_count == 2 and heads["S3"].total_amount == 6.0
    assert heads["S3"].po_due_date == dt.date(2026, 6, 9) and heads["S3"].po_origin == "DIRECT_INJECTION"


TRACK_SCHEMA = (
    "po_line_id string, po_document_id string, supplier_id string, bom_update string, fulfillment_mode string, "
    "vpo string, order_qty double, final_requested_delivery_date date, current_eta date, status string, "
    "is_active boolean, last_seen_in_sync timestamp, updated_at timestamp"
)
FEED_SCHEMA = (
    "inv string, bom_code string, po_number_ref string, supplier_name string, gross_qty double, "
    "require_date date, eta date, remark string, pic string"
)


def test_external_sync_inserts_updates_and_finds_unseen_lines(spark):
    materials, suppliers = _masters(spark)
    quotes = spark.createDataFrame([("M1", 2.0), ("M1", 0.0), ("M2", None)], "bom_update string, unit_price double")
    d = dt.date(2026, 6, 10)
    feed1 = spark.createDataFrame([
        ("INV-1", "M1", "PO1", "acme", 3.0, d, None, "a", None),
        ("INV-1", "M1", "PO1b", "acme", 2.0, d - dt.timedelta(days=1), None, "b", None),
        ("INV-1", "M2", "PO1", "acme", 1.0, d, d, None, "Zed"),
        ("INV-2", "M2", "PO2", "unknown co", 1.0, d, None, None, None),
        ("INV-3", "M9", "PO3", "acme", 1.0, d, None, None, None),
    ], FEED_SCHEMA)
    tracking = spark.createDataFrame([], TRACK_SCHEMA)
    t1, h1 = purchase.sync_external_feed(feed1, tracking, purchase.empty_headers(spark), materials, suppliers,
                                         quotes, NOW, "SYNC_1")
    rows = {(r.po_document_id, r.bom_update): r for r in t1.collect()}
    assert set(rows) == {("EXT_DOC_INV1", "M1"), ("EXT_DOC_INV1", "M2"), ("EXT_DOC_INV2", "M2")}
    m1 = rows[("EXT_DOC_INV1", "M1")]
    assert m1.order_qty == 5.0 and m1.final_requested_delivery_date == d - dt.timedelta(days=1)
    assert m1.status == "ISSUED" and m1.sync_action == "INSERTED" and m1.fulfillment_mode == "PRIVATE"
    assert m1.supplier_id == "S1" and rows[("EXT_DOC_INV2", "M2")].supplier_id == "UNKNOWN"
    heads = {r.po_document_id: r for r in h1.collect()}
    assert heads["EXT_DOC_INV1"].po_number_ref == "PO1, PO1b"
    assert heads["EXT_DOC_INV1"].line_count == 2 and heads["EXT_DOC_INV1"].total_amount == 10.0
    # the second feed revises one line, and another line has moved on meanwhile
    t1 = t1.drop("sync_action").withColumn(
        "status", F.when(F.col("bom_update") == "M2", F.lit("CONFIRMED")).otherwise(F.col("status")))
    later = NOW + dt.timedelta(days=4)
    feed2 = spark.createDataFrame([
        ("INV-1", "M1", "PO1", "acme", 7.0, None, d, "c", None),
        ("INV-2", "M2", "PO2", "unknown co", 1.0, d, None, None, None),
    ], FEED_SCHEMA)
    t2, h2 = purchase.sync_external_feed(feed2, t1, h1, materials, suppliers, quotes, later, "SYNC_2")
    rows = {(r.po_document_id, r.bom_update): r for r in t2.collect()}
    m1 = rows[("EXT_DOC_INV1", "M1")]
    assert m1.sync_action == "UPDATED" and m1.order_qty == 7.0
    assert m1.final_requested_delivery_date == d - dt.timedelta(days=1) and m1.current_eta == d
    seen = rows[("EXT_DOC_INV2", "M2")]
    assert seen.sync_action == "SEEN" and seen.order_qty == 1.0 and seen.last_seen_in_sync == later
    assert h2.count() == 2
    unseen = [(r.po_document_id, r.bom_update) for r in purchase.unseen_lines(t2.drop("sync_action"), h2, later)
              .collect()]
    assert unseen == [("EXT_DOC_INV1", "M2")]


def test_number_within_descending_with_nulls_and_copies(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        g = rnd.choice(["A", "A", "A", "B", None])
        v = rnd.choice([None, 1, 2, 3, 4])
        rows.append((g, v, f"x{rnd.randint(0, 5)}"))
    rows += [("A", 9, "copy")] * 7
    df = spark.createDataFrame(rows, "g string, v int, s string")
    got = number_within(df, ["g"], [F.col("v").desc(), F.col("s").asc()], name="n", partitions=5).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r)
    for g, rs in by_group.items():
        assert sorted(r.n for r in rs) == list(range(1, len(rs) + 1))
        ordered = [(r.v, r.s) for r in sorted(rs, key=lambda r: r.n)]
        want = sorted(((v, s) for gg, v, s in rows if gg == g),
                      key=lambda t: (t[0] is None, -(t[0] or 0), t[1]))
        assert ordered == want
