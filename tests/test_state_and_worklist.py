"""State of streams, tables replaced in parts, and buyers' lists, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pegboard.plans import balance, demand, requisitions, uploads
from pegboard.sources.releases import Releases
from pegboard.sources.tables import Tables

UTC = dt.timezone.utc


def test_codes_that_differ_in_spaces_are_stocks_of_their_own(spark):
    counts = spark.createDataFrame(
        [("b", code, qty, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1)) for code, qty in (("300005006", 723.0), (" 300005006 ", 800.0))],
        "upload_batch_id string, raw_bom_update string, raw_qty double, extracted_snapshot_date date, uploaded_at timestamp")
    materials = spark.createDataFrame([("300005006", "Giấy")], "bom_update string, main_group string")
    stock = balance.stock_reset(Tables(spark, frames={"stock_counts": counts, "materials": materials}))
    supply = stock.select(F.col("stock_id").alias("unified_id"), "bom_update", F.col("inventory_qty").alias("qty_available"), F.col("snapshot_date").alias("supply_date"))
    wanted = spark.createDataFrame([("d1", "300005006", 1000.0), ("d2", "300005006", 1000.0)], "demand_id string, bom_update string, gross_demand_qty double").withColumns(
        {"vpo": F.lit("V"), "fulfillment_mode": F.lit("PUBLIC"), "requested_delivery_date": F.lit(dt.date(2026, 2, 1))})
    got = balance.fifo_pegging(wanted, supply).groupBy("demand_id").agg(F.sum("allocated_qty").alias("q")).collect()
    assert {r.demand_id: r.q for r in got} == {"d1": 1000.0, "d2": 523.0}


def test_sources_without_rows_keep_their_state(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    columns = ("issuance_id string, bom_update string, vpo string, source_id string, cumulative_issuance_qty double, snapshot_date date, "
               "synced_at timestamp, sync_batch_id string")
    row = lambda key, source, qty, day: (key, "300001", "V", source, qty, dt.date(2026, 1, day), dt.datetime(2026, 1, day), f"b{day}")
    tables = lambda *rows: Tables(spark, frames={"issuance": spark.createDataFrame(list(rows), columns)})
    first = demand.replace_issuance(tables(row("a", "S1", 1.0, 1), row("a", "S1", None, 2), row("b", "S2", 3.0, 1)), releases)
    assert sorted(map(tuple, first.collect())) == [("S1", 1, "REPLACED"), ("S2", 1, "REPLACED")]
    second = demand.replace_issuance(tables(row("c", "S1", 9.0, 3)), releases)
    assert sorted(map(tuple, second.collect())) == [("S1", 1, "REPLACED"), ("S2", 0, "NO_DATA")]
    assert {(r.issuance_id, r.cumulative_issuance_qty) for r in releases.read("issuance").collect()} == {("b", 3.0), ("c", 9.0)}


def test_audit_has_a_row_per_rule_on_empty_tables(spark):
    decisions = spark.createDataFrame([], "decision_id string, requisition_id string, qty_to_approve double, validation_status string, updated_at timestamp")
    held = spark.createDataFrame([("r1", 5.0, dt.datetime(2026, 1, 1))], "requisition_id string, qty_approved double, updated_at timestamp")
    none = requisitions.decision_merge_audit(decisions, held.limit(0)).collect()
    assert [(r.checked, r.violations, r.status) for r in none] == [(0, 0, "PASS")] * 4
    at = lambda minute: dt.datetime(2026, 12, 30, 23, minute, tzinfo=UTC)
    some = spark.createDataFrame([("1", "r1", 5.0, "PROCESSED", at(1)), ("2", "r1", None, "PROCESSED", at(2)), ("3", "r9", -1.0, "PROCESSED", at(0)),
                                  ("4", "r1", 1.0, "PENDING", at(29)), ("5", "r1", 1.0, "PENDING", at(30))], decisions.schema)
    found = {r.check_name: (r.checked, r.violations) for r in requisitions.decision_merge_audit(some, held).collect()}
    assert found == {"NEGATIVE_QTY": (5, 1), "STUCK_PENDING": (2, 1), "NOT_MERGED": (3, 1), "QTY_CHANGED": (1, 1)}


def test_lost_lines_come_back_once(spark, tmp_path):
    repaired, earlier = dt.datetime(2026, 5, 1, tzinfo=UTC), dt.datetime(2026, 1, 1, tzinfo=UTC)
    line = lambda order, code, key, amount, start, end: (order, code, key, amount, dt.datetime(2025, 1, start, tzinfo=UTC), earlier, end)
    rows = [line("o1", "m", "k1", 1.0, 1, repaired), line("o1", "m", "k2", 2.0, 3, repaired), line("o1", "m", "k3", 3.0, 9, earlier),
            line("o2", "m", "k1", 4.0, 1, repaired), line("o2", "m", "k4", 5.0, 1, None), line("o3", "m", "k5", 6.0, 1, earlier)]
    table = spark.createDataFrame(rows, "production_order_id string, bom_update string, bom_order_list_final_id string, bom_consumption double, "
                                        "valid_from_ts timestamp, updated_at timestamp, valid_to_ts timestamp")
    releases = Releases(spark, str(tmp_path))
    back = uploads.recover_lines(table, repaired, releases).collect()
    assert [(r.production_order_id, r.bom_order_list_final_id, r.bom_consumption, r.expired_rows) for r in back] == [("o1", "k2", 2.0, 2)]
    after = table.unionByName(releases.read("order_boms")).where("valid_to_ts IS NULL")
    assert {(r.production_order_id, r.n) for r in after.groupBy("production_order_id").agg(F.count("*").alias("n")).collect()} == {("o1", 1), ("o2", 1)}
