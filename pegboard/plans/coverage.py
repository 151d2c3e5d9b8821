"""How well supply covers demand, by both demand methods, and how suppliers deliver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegboard.plans.balance import BALANCE_STEPS, LEDGER_APPEND_SQL
from pegboard.plans.demand import DEFAULT_AS_OF
from pegboard.plans.sqltext import chain

# Net quantities up to this count as covered.
SHORT_ABOVE = 0.0001
# The methods diverge when they differ by more than this share of the completion method's shortage.
DIVERGENT_SHARE = 0.2


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _percent(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.lit(100.0) * F.col(part) / F.col(whole))


def coverage_by_group(ledger: DataFrame) -> DataFrame:
    """Covered share and phantom demand of each run, material group and demand method."""
    return ledger.groupBy("ledger_date", "main_group", "calc_method_used").agg(
        F.count(F.lit(1)).alias("demand_rows"),
        F.count_if(F.col("net_shortage_qty") > SHORT_ABOVE).alias("short_rows"),
        F.count_if("has_issuance_data").alias("issuance_rows"),
        _total("gross_demand_qty").alias("gross_qty"), _total("completion_gross").alias("completion_qty"),
        _total("issuance_gross").alias("issuance_qty"), _total("net_shortage_qty").alias("shortage_qty"),
        _total("allocated_qty").alias("allocated_qty"),
    ).withColumn("phantom_qty", F.col("completion_qty") - F.col("issuance_qty")).withColumns({
        "coverage_pct": _percent("allocated_qty", "gross_qty"),
        "short_rows_pct": _percent("short_rows", "demand_rows"),
        "phantom_pct": _percent("phantom_qty", "completion_qty"),
    })


COVERAGE_BY_GROUP_SQL = """
SELECT *, 100.0 * allocated_qty / nullif(gross_qty, 0) AS coverage_pct, 100.0 * short_rows / demand_rows AS short_rows_pct,
       100.0 * phantom_qty / nullif(completion_qty, 0) AS phantom_pct
FROM (SELECT ledger_date, main_group, calc_method_used, count(*) AS demand_rows,
             count(*) FILTER (WHERE net_shortage_qty > 0.0001) AS short_rows,
             count(*) FILTER (WHERE has_issuance_data) AS issuance_rows,
             coalesce(sum(gross_demand_qty), 0) AS gross_qty, coalesce(sum(completion_gross), 0) AS completion_qty,
             coalesce(sum(issuance_gross), 0) AS issuance_qty, coalesce(sum(net_shortage_qty), 0) AS shortage_qty,
             coalesce(sum(allocated_qty), 0) AS allocated_qty,
             coalesce(sum(completion_gross), 0) - coalesce(sum(issuance_gross), 0) AS phantom_qty
      FROM ledger GROUP BY ALL)
"""


def shortage_method_status(ledger: DataFrame) -> DataFrame:
    """Per short material, whether both demand methods see the same shortage.

    PHANTOM: only the completion method sees one, since the warehouse has already issued the material.
    """
    completion, issuance = F.col("shortage_completion"), F.col("shortage_issuance")
    return ledger.filter(F.col("net_shortage_qty") > SHORT_ABOVE).select(
        "bom_update", (F.col("completion_gross") - F.col("allocated_qty")).alias("c"),
        (F.col("issuance_gross") - F.col("allocated_qty")).alias("i"),
    ).groupBy("bom_update").agg(
        _total("c").alias("shortage_completion"), _total("i").alias("shortage_issuance"),
    ).withColumn("method_delta", completion - issuance).withColumn(
        "method_status",
        F.when((issuance <= 0) & (completion > 0), F.lit("PHANTOM"))
        .when(F.abs("method_delta") > DIVERGENT_SHARE * F.greatest(completion, F.lit(0.001)), F.lit("DIVERGENT"))
        .otherwise(F.lit("ALIGNED")),
    )


SHORTAGE_METHOD_STATUS_SQL = """
SELECT *, CASE WHEN shortage_issuance <= 0 AND shortage_completion > 0 THEN 'PHANTOM'
               WHEN abs(method_delta) > 0.2 * greatest(shortage_completion, 0.001) THEN 'DIVERGENT'
               ELSE 'ALIGNED' END AS method_status
FROM (SELECT bom_update, coalesce(sum(completion_gross - allocated_qty), 0) AS shortage_completion,
             coalesce(sum(issuance_gross - allocated_qty), 0) AS shortage_issuance,
             coalesce(sum(completion_gross - allocated_qty), 0) - coalesce(sum(issuance_gross - allocated_qty), 0)
               AS method_delta
      FROM ledger WHERE net_shortage_qty > 0.0001 GROUP BY bom_update)
"""


def supplier_delivery_performance(po_lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Punctuality, completeness and overdue lines of each supplier. Cancelled lines don't count."""
    arrived, promised = F.col("actual_arrival_date"), F.coalesce("agreed_delivery_date", "final_requested_delivery_date")
    counts = ~F.coalesce(F.col("status") == "CANCELLED", F.lit(False))
    late = F.when(counts, F.datediff(arrived, promised))
    overdue = counts & F.col("is_active") & arrived.isNull() & (promised < F.lit(as_of))
    received = counts & F.col("actual_received_qty").isNotNull()
    return po_lines.groupBy("supplier_id").agg(
        F.count_if(counts & arrived.isNotNull()).alias("arrived_lines"),
        F.count_if(late <= 0).alias("__on_time"),
        F.avg(late).alias("avg_delay_days"),
        F.sum(F.when(received, F.col("actual_received_qty"))).alias("__received"),
        F.sum(F.when(received, F.col("order_qty"))).alias("__ordered"),
        F.count_if(overdue).alias("overdue_lines"),
        F.coalesce(F.sum(F.when(overdue, F.col("order_qty"))), F.lit(0.0)).alias("overdue_qty"),
    ).select(
        "supplier_id", "arrived_lines",
        F.when(F.col("arrived_lines") > 0, F.col("__on_time") / F.col("arrived_lines")).alias("on_time_share"),
        "avg_delay_days", F.when(F.col("__ordered") != 0, F.col("__received") / F.col("__ordered")).alias("fill_rate"),
        "overdue_lines", "overdue_qty",
    )


SUPPLIER_DELIVERY_PERFORMANCE_QUERY_SQL = """
WITH l AS (SELECT *, coalesce(agreed_delivery_date, final_requested_delivery_date) AS promised
           FROM po_lines WHERE status <> 'CANCELLED')
SELECT s.supplier_id, count(l.actual_arrival_date) AS arrived_lines,
       count(*) FILTER (WHERE l.actual_arrival_date <= l.promised) / nullif(count(l.actual_arrival_date), 0) AS on_time_share,
       avg(l.actual_arrival_date - l.promised) AS avg_delay_days,
       sum(l.actual_received_qty) / nullif(sum(l.order_qty) FILTER (WHERE l.actual_received_qty IS NOT NULL), 0) AS fill_rate,
       count(*) FILTER (WHERE l.is_active AND l.actual_arrival_date IS NULL AND l.promised < DATE '2026-12-31') AS overdue_lines,
       coalesce(sum(l.order_qty) FILTER (WHERE l.is_active AND l.actual_arrival_date IS NULL
                                           AND l.promised < DATE '2026-12-31'), 0) AS overdue_qty
FROM (SELECT DISTINCT supplier_id FROM po_lines) s LEFT JOIN l ON l.supplier_id IS NOT DISTINCT FROM s.supplier_id
GROUP BY s.supplier_id
"""

_LEDGER_STEPS = BALANCE_STEPS + (("ledger", LEDGER_APPEND_SQL),)
COVERAGE_BY_GROUP_QUERY_SQL = chain(*_LEDGER_STEPS, final=COVERAGE_BY_GROUP_SQL)
SHORTAGE_METHOD_STATUS_QUERY_SQL = chain(*_LEDGER_STEPS, final=SHORTAGE_METHOD_STATUS_SQL)
