"""Streams over tables in one file, in many files and out of order; units and alerts on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pegboard import jobs
from pegboard.functions import unit_code
from pegboard.operators.fifo import running_intervals


@pytest.fixture(scope="module")
def in_parts(spark, data_root, tmp_path_factory):
    """The stream tables as folders of part files, latest rows first."""
    folder = tmp_path_factory.mktemp("parts")
    for name, latest in (("status_logs", "logged_at"), ("supplier_feedback", "updated_at"), ("prod_orders", "updated_at"), ("po_lines", "updated_at")):
        rows = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        rows.repartitionByRange(4, F.col(latest).desc()).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [jobs.status_queue_stream, jobs.feedback_queue_stream, jobs.latest_log_per_key])
def test_stream_reads_folders_like_files(spark, data_root, in_parts, job):
    once = sorted(map(str, job(spark, f"{data_root}/sf0.001").collect()))
    assert once and sorted(map(str, job(spark, in_parts).collect())) == once


def test_units(spark):
    raw = ["Kg", "KG (kilogram)", "PCS", "pcs", "Cái", "卷", "Cuộn", "m2", "thùng ", None]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(raw)], "i int, u string").select("i", unit_code("u").alias("u")).orderBy("i").collect()
    assert [r.u for r in rows] == ["kg", "kg", "pcs", "pcs", "pcs", "roll", "roll", "m2", "thùng", ""]


def test_running_intervals_of_undated_rows(spark):
    rows = [("M", None, f"BOL-{i:02d}", 1.0 + i) for i in range(20)] + [("M", dt.date(2025, 1, 1), "BOL-00", 5.0)]
    out = running_intervals(spark.createDataFrame(rows, "k string, d date, id string, q double"), "k", "d", "id", "q").collect()
    ends = {(r.d is None, r.id): r.range_end for r in out}
    assert ends[True, "BOL-03"] == 1 + 2 + 3 + 4 and ends[False, "BOL-00"] == sum(range(1, 21)) + 5
