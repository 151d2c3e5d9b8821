"""Sheets made up for the tests: grids of any width, changed headers, rows of keys and dates, merged cells."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pegboard.functions import strip_whitespace
from pegboard.plans.external_feed import read_external_feed
from pegboard.plans.order_uploads import typed_date
from pegboard.sources import sheets


def cells(spark, *rows):
    return sheets.sheet_cells(spark.createDataFrame(list(enumerate(rows)), "sheet_row long, cells array<string>"))


def test_grid_skips_captions_serials_and_empty_cells(spark):
    grid = cells(spark, ["Material", "VPO-1", " VPO-2 ", "45678", None, "VPO-1"],
                 ["300001", "5", "", "9", "7", "2"], [" 300002\r", "-1", "3.5", None, None, "x"], ["Total issued", "5", "3"], ["#REF!", "1", "1"],
                 [None, "8"], ["A code that is far too long", "1"])
    found = sorted(map(tuple, sheets.unpivot_grid(grid).collect()))
    assert found == [("300001", "VPO-1", 2.0), ("300001", "VPO-1", 5.0), ("300002", "VPO-2", 3.5)]


def test_grid_with_100_000_customer_orders(spark):
    wide = 100_000
    grid = cells(spark, ["", *[f"V{k}" for k in range(wide)]], ["300001", *["1"] * wide])
    total = sheets.unpivot_grid(grid).agg(F.sum("qty"), F.count_distinct("vpo")).first()
    assert tuple(total) == (wide, wide)


def test_later_column_wins_and_text_is_no_date(spark):
    plan = cells(spark, ["po-1", "PO-1", "PO 1", None, "PO-2", "PO-1"], ["2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04", "soon", "tbd"])
    pairs = sheets.header_pairs(plan, 0, 1, F.upper(strip_whitespace("cell")), typed_date("cell")).collect()
    assert {r.key: r.value.day for r in pairs} == {"PO-1": 2, "PO 1": 3}


def test_first_sheet_with_all_key_columns_is_read(spark):
    main = spark.createDataFrame([("a", 1)], "`PO No` string, Amount int")
    fallback = spark.createDataFrame([("b", 2)], "` ORDER ` string, `pieces.1` int")
    layouts = [(main, {"ref": "po no", "qty": "Qty"}), (fallback, {"ref": "order", "qty": "Pieces.1", "note": "note"})]
    assert sheets.first_readable(layouts, ["ref", "qty"]).collect() == [("b", 2, None)]
    assert sheets.first_readable(layouts, ["ref"]).collect() == [("a", None)]
    with pytest.raises(sheets.UnreadableSheets, match="sheet 1 lacks note; sheet 2 lacks price"):
        sheets.first_readable([(main, {"note": "no such", "price": "amount"}), (fallback, {"note": "order"})], ["note", "price"])


def test_external_feed_keeps_order_lines_only(spark):
    layout = {c: c for c in ("intake_id", "session_id", "document_ref", "supplier_name", "bom_update", "order_qty", "requested_date")}
    rows = [("1", "s", " Po-7 ", "A", "300001\r", "5", "2026-03-01"), ("2", "s", "PO-8", None, "300002", "1.5", None),
            ("3", "s", "#REF!", "A", "300001", "5", None), ("4", "s", "0.00", "A", "300001", "5", None), ("5", "s", "PO-9", "A", " ", "5", None),
            ("6", "s", "PO-9", "A", "300001", "0", None), ("7", "s", "PO-9", "A", "300001", "NaN", None), ("8", "s", None, "A", "300001", "1", None)]
    sheet = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in layout))
    plan = cells(spark, ["PO-7"], ["01/04/2026"])
    found = {r.intake_id: (r.document_key, r.document_ref, r.bom_update, r.order_qty, r.eta) for r in read_external_feed([(sheet, layout)], plan).collect()}
    assert found == {"1": ("PO7", "Po-7", "300001", 5.0, dt.date(2026, 4, 1)), "2": ("PO8", "PO-8", "300002", 1.5, None)}


def test_merged_cells_are_filled_across_ranges(spark):
    rng = random.Random(4)
    names = [rng.choice([None, "", "A", "B", "C"]) if k > 3 and rng.random() < 0.05 else None for k in range(3000)]
    expected, block, first = [], None, None
    for k, name in enumerate(names):
        if name:
            block, first = name, k
        expected.append((k, block, None if first is None else k - first + 1))
    sheet = spark.createDataFrame(list(enumerate(names)), "sheet_row long, name string").repartition(7)
    found = sheets.read_merged_cells(sheet, "name").orderBy("sheet_row")
    assert list(map(tuple, found.select("sheet_row", "name", "block_row").collect())) == expected
    assert sheets.read_merged_cells(sheet.limit(0), "name").count() == 0
