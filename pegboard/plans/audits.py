"""Audit and study queries over lines, demand, issuance and shortages.

They answer the recurring questions of planners and analysts: how tolerances
are spread, where issuance does not reach demand, how much rounding each
customer order separately wastes, which keys are duplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pegboard.functions import bq_greatest, clean_material_code, fround
from pegboard.plans.balance import BALANCE_STEPS
from pegboard.plans.demand import DEMAND_STEPS, OPEN_STATES, active_lines, active_orders
from pegboard.plans.sqltext import chain
from pegboard.sources.tables import Tables

# Tolerance applied in the what-if comparison of demand totals.
FIXED_TOLERANCE = 0.10
# Only material totals above this count as shortage candidates.
CANDIDATE_MIN_SHORTAGE = 10.0
CANDIDATE_TOP = 3
DEFAULT_SNAPSHOT_AT = dt.datetime(2026, 12, 31, 0, 0, 0)


def _one_row_total(df: DataFrame, name: str) -> DataFrame:
    return F.broadcast(df.agg(F.count(F.lit(1)).alias(name)))


def tolerance_distribution(t: Tables) -> DataFrame:
    """Active BOM lines per tolerance value, with the share of all active lines."""
    lines = active_lines(t)
    g = lines.groupBy("bom_tolerance").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("bom_update").alias("n_materials"),
    )
    # One-row total: a broadcast of fixed size.
    return g.crossJoin(_one_row_total(lines, "__all")).select(
        "bom_tolerance", "n_lines", "n_materials",
        (F.lit(100.0) * F.col("n_lines") / F.col("__all")).alias("pct"),
    )


TOLERANCE_DISTRIBUTION_SQL = """
SELECT bom_tolerance, count(*) AS n_lines, count(DISTINCT bom_update) AS n_materials,
       100.0 * count(*) / (SELECT count(*) FROM order_boms WHERE valid_to_ts IS NULL) AS pct
FROM order_boms WHERE valid_to_ts IS NULL GROUP BY bom_tolerance
"""


def tolerance_spread(t: Tables) -> DataFrame:
    """Materials whose active lines carry more than one distinct tolerance."""
    pairs = active_lines(t).filter(F.col("bom_tolerance").isNotNull()).select(
        "bom_update", "bom_tolerance"
    ).distinct()
    g = pairs.groupBy("bom_update").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.array_sort(F.collect_list("bom_tolerance")).alias("tolerances"),
        (F.max("bom_tolerance") - F.min("bom_tolerance")).alias("spread"),
    )
    return g.filter(F.col("n_distinct") > 1)


TOLERANCE_SPREAD_SQL = """
SELECT bom_update, count(DISTINCT bom_tolerance) AS n_distinct,
       list_sort(list_distinct(list(bom_tolerance))) AS tolerances,
       max(bom_tolerance) - min(bom_tolerance) AS spread
FROM order_boms WHERE valid_to_ts IS NULL AND bom_tolerance IS NOT NULL
GROUP BY bom_update HAVING count(DISTINCT bom_tolerance) > 1
"""


def tolerance_impact(demand: DataFrame) -> DataFrame:
    """Demand totals under each line's tolerance versus a fixed 10 %, per method."""
    qty = F.col("finished_goods_order_qty")
    cons = F.col("bom_consumption")
    fixed = F.lit(1.0 + FIXED_TOLERANCE)
    completion_fixed = (
        bq_greatest(F.lit(0.0), qty - F.coalesce(F.col("completion_qty"), F.lit(0.0))) * cons * fixed
    )
    issuance_fixed = bq_greatest(
        F.lit(0.0), qty * cons * fixed - F.coalesce(F.col("issued_qty"), F.lit(0.0))
    )
    comp = demand.filter(F.col("completion_gross").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("completion_gross").alias("own_total"),
        F.sum(completion_fixed).alias("fixed_total"),
    ).withColumn("method", F.lit("COMPLETION"))
    iss = demand.filter(F.col("issuance_gross").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("issuance_gross").alias("own_total"),
        F.sum(issuance_fixed).alias("fixed_total"),
    ).withColumn("method", F.lit("ISSUANCE"))
    both = comp.unionByName(iss)
    return both.select(
        "method", "n_rows", "own_total", "fixed_total",
        (F.col("fixed_total") - F.col("own_total")).alias("diff"),
    )


def multi_order_materials(demand: DataFrame) -> DataFrame:
    """Materials needed by more than one production order, with the order list."""
    pairs = demand.select("bom_update", "production_order_id").distinct()
    vpos = demand.groupBy("bom_update").agg(F.count_distinct("vpo").alias("n_vpos"))
    g = pairs.groupBy("bom_update").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.array_sort(F.collect_list("production_order_id")).alias("orders"),
    ).filter(F.col("n_orders") > 1)
    return g.join(vpos, "bom_update", "left").select("bom_update", "n_orders", "n_vpos", "orders")


MULTI_ORDER_MATERIALS_SQL = """
SELECT bom_update, count(DISTINCT production_order_id) AS n_orders, count(DISTINCT vpo) AS n_vpos,
       list_sort(list_distinct(list(production_order_id))) AS orders
FROM demand_lines GROUP BY bom_update HAVING count(DISTINCT production_order_id) > 1
"""


def mode_group_distribution(t: Tables) -> DataFrame:
    """Active BOM lines by fulfillment mode and material group."""
    mats = t.materials.select("bom_update", "main_group")
    j = active_lines(t).join(mats, "bom_update", "left")
    return j.groupBy("fulfillment_mode", "main_group").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("bom_update").alias("n_materials"),
    )


MODE_GROUP_DISTRIBUTION_SQL = """
SELECT l.fulfillment_mode, m.main_group, count(*) AS n_lines, count(DISTINCT l.bom_update) AS n_materials
FROM order_boms l LEFT JOIN materials m ON l.bom_update = m.bom_update
WHERE l.valid_to_ts IS NULL GROUP BY 1, 2
"""


def _dup_check(df: DataFrame, name: str, keys: list[str], active) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count_if(active).alias("__act"))
    totals = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(active).alias("n_active_rows"),
    )
    keyed = per_key.agg(
        F.count(F.lit(1)).alias("n_distinct_keys"),
        F.count_if(F.col("__act") > 1).alias("keys_multi_active"),
    )
    return totals.crossJoin(keyed).select(
        F.lit(name).alias("check_name"), "n_rows", "n_distinct_keys", "n_active_rows",
        "keys_multi_active",
    )


def duplicate_audit(t: Tables) -> DataFrame:
    """Rows versus distinct keys, and keys with several active rows, per core table."""
    po_active = F.col("valid_to_ts").isNull()
    checks = [
        _dup_check(t.prod_orders, "prod_orders", ["production_order_id"], po_active),
        _dup_check(t.order_boms, "order_boms", ["bom_order_list_final_id"], po_active),
        _dup_check(t.order_boms, "order_boms_pair", ["production_order_id", "bom_update"], po_active),
        _dup_check(t.materials, "materials", ["bom_update"], F.lit(True)),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


DUPLICATE_AUDIT_SQL = """
SELECT 'prod_orders' AS check_name, count(*) AS n_rows, count(DISTINCT production_order_id) AS n_distinct_keys,
       count(*) FILTER (WHERE valid_to_ts IS NULL) AS n_active_rows,
       (SELECT count(*) FROM (SELECT production_order_id FROM prod_orders WHERE valid_to_ts IS NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS keys_multi_active
FROM prod_orders
UNION ALL
SELECT 'order_boms', count(*), count(DISTINCT bom_order_list_final_id),
       count(*) FILTER (WHERE valid_to_ts IS NULL),
       (SELECT count(*) FROM (SELECT bom_order_list_final_id FROM order_boms WHERE valid_to_ts IS NULL
                              GROUP BY 1 HAVING count(*) > 1))
FROM order_boms
UNION ALL
SELECT 'order_boms_pair', count(*), count(DISTINCT (production_order_id, bom_update)),
       count(*) FILTER (WHERE valid_to_ts IS NULL),
       (SELECT count(*) FROM (SELECT production_order_id, bom_update FROM order_boms WHERE valid_to_ts IS NULL
                              GROUP BY 1, 2 HAVING count(*) > 1))
FROM order_boms
UNION ALL
SELECT 'materials', count(*), count(DISTINCT bom_update), count(*),
       (SELECT count(*) FROM (SELECT bom_update FROM materials GROUP BY 1 HAVING count(*) > 1))
FROM materials
"""


def demand_issuance_coverage(demand: DataFrame, issued: DataFrame) -> DataFrame:
    """Demand pairs versus issuance pairs (material, customer order): both, one side only."""
    d = demand.select("bom_update", "vpo").distinct().withColumn("__d", F.lit(True))
    i = issued.select("bom_update", "vpo").distinct().withColumn("__i", F.lit(True))
    j = d.join(i, ["bom_update", "vpo"], "full")
    cls = (
        F.when(F.col("__d") & F.col("__i"), F.lit("IN_BOTH"))
        .when(F.col("__d"), F.lit("DEMAND_ONLY"))
        .otherwise(F.lit("ISSUANCE_ONLY"))
    )
    return j.groupBy(cls.alias("coverage")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("bom_update").alias("n_materials"),
    )


DEMAND_ISSUANCE_COVERAGE_SQL = """
SELECT CASE WHEN d.bom_update IS NOT NULL AND i.bom_update IS NOT NULL THEN 'IN_BOTH'
            WHEN d.bom_update IS NOT NULL THEN 'DEMAND_ONLY' ELSE 'ISSUANCE_ONLY' END AS coverage,
       count(*) AS n_pairs, count(DISTINCT coalesce(d.bom_update, i.bom_update)) AS n_materials
FROM (SELECT DISTINCT bom_update, vpo FROM demand_lines) d
FULL JOIN (SELECT DISTINCT bom_update, vpo FROM issued_state) i
  ON d.bom_update = i.bom_update AND d.vpo = i.vpo
GROUP BY 1
"""


def issuance_vs_demand(demand: DataFrame, issued: DataFrame) -> DataFrame:
    """Per demanded material: customer orders with demand, with issuance, and both."""
    d = demand.select("bom_update", "vpo").distinct().withColumn("__d", F.lit(1))
    ipairs = issued.select("bom_update", "vpo").distinct().withColumn("__i", F.lit(1))
    matched = d.join(ipairs, ["bom_update", "vpo"], "inner").groupBy("bom_update").agg(
        F.count(F.lit(1)).alias("matched_vpos")
    )
    ivpos = ipairs.groupBy("bom_update").agg(F.count(F.lit(1)).alias("issued_vpos"))
    itotal = issued.groupBy("bom_update").agg(F.sum("cumulative_issuance_qty").alias("issued_total"))
    dv = d.groupBy("bom_update").agg(F.count(F.lit(1)).alias("demand_vpos"))
    j = dv.join(ivpos, "bom_update", "left").join(matched, "bom_update", "left").join(
        itotal, "bom_update", "left"
    )
    iv = F.coalesce(F.col("issued_vpos"), F.lit(0))
    mv = F.coalesce(F.col("matched_vpos"), F.lit(0))
    return j.select(
        "bom_update", "demand_vpos",
        iv.cast("bigint").alias("issued_vpos"),
        mv.cast("bigint").alias("matched_vpos"),
        F.coalesce(F.col("issued_total"), F.lit(0.0)).alias("issued_total"),
        F.when(iv == 0, F.lit("NO_ISSUANCE")).when(mv == 0, F.lit("VPO_MISMATCH"))
        .otherwise(F.lit("OK")).alias("status"),
    )


ISSUANCE_VS_DEMAND_SQL = """
SELECT d.bom_update, d.demand_vpos, coalesce(i.issued_vpos, 0) AS issued_vpos,
       coalesce(m.matched_vpos, 0) AS matched_vpos, coalesce(i.issued_total, 0) AS issued_total,
       CASE WHEN coalesce(i.issued_vpos, 0) = 0 THEN 'NO_ISSUANCE'
            WHEN coalesce(m.matched_vpos, 0) = 0 THEN 'VPO_MISMATCH' ELSE 'OK' END AS status
FROM (SELECT bom_update, count(DISTINCT vpo) AS demand_vpos FROM demand_lines GROUP BY 1) d
LEFT JOIN (SELECT bom_update, count(DISTINCT vpo) AS issued_vpos,
                  sum(cumulative_issuance_qty) AS issued_total FROM issued_state GROUP BY 1) i
  ON d.bom_update = i.bom_update
LEFT JOIN (SELECT x.bom_update, count(*) AS matched_vpos
           FROM (SELECT DISTINCT bom_update, vpo FROM demand_lines) x
           JOIN (SELECT DISTINCT bom_update, vpo FROM issued_state) y
             ON x.bom_update = y.bom_update AND x.vpo = y.vpo GROUP BY 1) m
  ON d.bom_update = m.bom_update
"""


def issuance_join_fanout(t: Tables, issued: DataFrame) -> DataFrame:
    """(material, customer order) pairs with several issued rows: where demand rows multiply."""
    multi = issued.groupBy("bom_update", "vpo").agg(
        F.count(F.lit(1)).alias("n_issuance_rows"),
        F.count_distinct("source_id").alias("n_sources"),
    ).filter(F.col("n_issuance_rows") > 1)
    open_orders = active_orders(t).filter(F.col("data_state").isin(*OPEN_STATES)).select(
        "production_order_id", "vpo"
    ).distinct()
    lines = active_lines(t).select("production_order_id", "bom_update").join(
        open_orders, "production_order_id", "inner"
    )
    n_lines = lines.join(multi.select("bom_update", "vpo"), ["bom_update", "vpo"], "left_semi").groupBy(
        "bom_update", "vpo"
    ).agg(F.count(F.lit(1)).alias("n_demand_lines"))
    return multi.join(n_lines, ["bom_update", "vpo"], "left").select(
        "bom_update", "vpo", "n_issuance_rows", "n_sources",
        F.coalesce(F.col("n_demand_lines"), F.lit(0)).cast("bigint").alias("n_demand_lines"),
    )


ISSUANCE_JOIN_FANOUT_SQL = """
SELECT m.bom_update, m.vpo, m.n_issuance_rows, m.n_sources, coalesce(l.n, 0) AS n_demand_lines
FROM (SELECT bom_update, vpo, count(*) AS n_issuance_rows, count(DISTINCT source_id) AS n_sources
      FROM issued_state GROUP BY 1, 2 HAVING count(*) > 1) m
LEFT JOIN (
  SELECT b.bom_update, o.vpo, count(*) AS n
  FROM order_boms b
  JOIN (SELECT DISTINCT production_order_id, vpo FROM prod_orders
        WHERE valid_to_ts IS NULL AND data_state IN ('RELEASED', 'PARTIALLY_RELEASED', 'PROCESSING')) o
    ON b.production_order_id = o.production_order_id
  WHERE b.valid_to_ts IS NULL GROUP BY 1, 2) l
  ON m.bom_update = l.bom_update AND m.vpo = l.vpo
"""


def supply_per_material(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Stock, on-order supply and public demand per material key, with the net shortage."""
    s = supply.select(
        clean_material_code("bom_update").alias("bom_update"),
        F.when(F.col("source_type") == "STOCK", F.col("qty_available")).alias("__stock"),
        F.when((F.col("source_type") == "PO") & (F.col("qty_available") > 0), F.col("qty_available"))
        .alias("__po"),
        F.lit(None).cast("double").alias("__dem"),
    )
    d = demand.select(
        clean_material_code("bom_update").alias("bom_update"),
        F.lit(None).cast("double").alias("__stock"),
        F.lit(None).cast("double").alias("__po"),
        F.when(F.col("fulfillment_mode") == "PUBLIC", F.col("gross_demand_qty")).alias("__dem"),
    )
    g = s.unionByName(d).groupBy("bom_update").agg(
        F.coalesce(F.sum("__stock"), F.lit(0.0)).alias("stock_qty"),
        F.coalesce(F.sum("__po"), F.lit(0.0)).alias("on_way_qty"),
        F.coalesce(F.sum("__dem"), F.lit(0.0)).alias("demand_qty"),
    )
    return g.withColumn(
        "net_shortage",
        F.greatest(F.lit(0.0), F.col("demand_qty") - F.col("stock_qty") - F.col("on_way_qty")),
    )


SUPPLY_PER_MATERIAL_SQL = """
SELECT bom_update, coalesce(sum(st), 0) AS stock_qty, coalesce(sum(po), 0) AS on_way_qty,
       coalesce(sum(dem), 0) AS demand_qty,
       greatest(0, coalesce(sum(dem), 0) - coalesce(sum(st), 0) - coalesce(sum(po), 0)) AS net_shortage
FROM (
  SELECT trim(replace(bom_update, chr(13), ''), ' ') AS bom_update,
         CASE WHEN source_type = 'STOCK' THEN qty_available END AS st,
         CASE WHEN source_type = 'PO' AND qty_available > 0 THEN qty_available END AS po,
         NULL::DOUBLE AS dem
  FROM supply_stack
  UNION ALL
  SELECT trim(replace(bom_update, chr(13), ''), ' '), NULL, NULL,
         CASE WHEN fulfillment_mode = 'PUBLIC' THEN gross_demand_qty END
  FROM demand_lines)
GROUP BY bom_update
"""


def top_shortage_candidates(public: DataFrame) -> DataFrame:
    """The three materials with the largest summed public shortage above ten."""
    totals = public.groupBy("bom_update").agg(F.sum("net_shortage_qty").alias("total")).filter(
        F.col("total") > CANDIDATE_MIN_SHORTAGE
    )
    top = totals.orderBy(F.col("total").desc(), F.col("bom_update").asc()).limit(CANDIDATE_TOP)
    # Ranking the at most three rows left after the limit.
    w = Window.orderBy(F.col("total").desc(), F.col("bom_update").asc())
    return top.select(F.row_number().over(w).alias("rank"), "bom_update", "total")


TOP_SHORTAGE_CANDIDATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, bom_update) AS INTEGER) AS rank, bom_update, total
FROM (SELECT bom_update, sum(net_shortage_qty) AS total FROM public_shortage GROUP BY 1
      HAVING sum(net_shortage_qty) > 10)
ORDER BY total DESC, bom_update LIMIT 3
"""


def rounding_waste(shortages: DataFrame) -> DataFrame:
    """Pieces wasted by rounding each customer order's shortage up separately."""
    per_vpo = shortages.groupBy("bom_update", "vpo").agg(F.sum("net_shortage_qty").alias("__q"))
    g = per_vpo.groupBy("bom_update").agg(
        F.count(F.lit(1)).alias("n_vpos"),
        F.sum(F.ceil("__q")).cast("double").alias("sum_of_ceils"),
        F.ceil(F.sum("__q")).cast("double").alias("ceil_of_sum"),
    )
    return g.select(
        "bom_update", "n_vpos", "sum_of_ceils", "ceil_of_sum",
        (F.col("sum_of_ceils") - F.col("ceil_of_sum")).alias("waste"),
        F.when(F.col("sum_of_ceils") != 0,
               fround(F.lit(100.0) * F.col("ceil_of_sum") / F.col("sum_of_ceils"), 2))
        .alias("efficiency_pct"),
    )


ROUNDING_WASTE_SQL = """
SELECT bom_update, count(*) AS n_vpos, CAST(sum(ceil(q)) AS DOUBLE) AS sum_of_ceils,
       CAST(ceil(sum(q)) AS DOUBLE) AS ceil_of_sum,
       CAST(sum(ceil(q)) - ceil(sum(q)) AS DOUBLE) AS waste,
       CASE WHEN sum(ceil(q)) <> 0 THEN round(100.0 * ceil(sum(q)) / sum(ceil(q)), 2) END AS efficiency_pct
FROM (SELECT bom_update, vpo, sum(net_shortage_qty) AS q FROM shortage_rows GROUP BY 1, 2)
GROUP BY bom_update
"""


def snapshot_timing(t: Tables, snapshot_at: dt.datetime = DEFAULT_SNAPSHOT_AT) -> DataFrame:
    """Age of a demand snapshot against the newest order update, with a verdict."""
    last = t.prod_orders.agg(F.max("updated_at").alias("last_order_update"))
    snap = F.lit(snapshot_at).cast("timestamp")
    return last.select(
        snap.alias("snapshot_at"),
        "last_order_update",
        F.timestamp_diff("HOUR", F.col("last_order_update"), snap).alias("hours_behind"),
        F.when(F.col("last_order_update") > snap, F.lit("STALE")).otherwise(F.lit("FRESH"))
        .alias("verdict"),
    )


SNAPSHOT_TIMING_SQL = """
SELECT TIMESTAMPTZ '2026-12-31 00:00:00+00' AS snapshot_at, max(updated_at) AS last_order_update,
       CAST(trunc((epoch(TIMESTAMPTZ '2026-12-31 00:00:00+00') - epoch(max(updated_at))) / 3600) AS BIGINT)
         AS hours_behind,
       CASE WHEN max(updated_at) > TIMESTAMPTZ '2026-12-31 00:00:00+00' THEN 'STALE' ELSE 'FRESH' END AS verdict
FROM prod_orders
"""


def sample_orders(t: Tables) -> DataFrame:
    """Progress reports of sample orders (excluded from completion updates)."""
    v = F.col("vpo")
    is_sample = v.like("SP%") | v.like("% SP") | F.upper(v).contains("SAMPLE")
    return t.status_logs.filter(F.coalesce(is_sample, F.lit(False))).select("log_id", "vpo", "source")


SAMPLE_ORDERS_SQL = """
SELECT log_id, vpo, source FROM status_logs
WHERE vpo LIKE 'SP%' OR vpo LIKE '% SP' OR contains(upper(vpo), 'SAMPLE')
"""


TOLERANCE_IMPACT_SQL = """
SELECT 'COMPLETION' AS method, count(*) AS n_rows, sum(completion_gross) AS own_total,
       sum(greatest(0, finished_goods_order_qty - coalesce(completion_qty, 0)) * bom_consumption * 1.1)
         AS fixed_total,
       sum(greatest(0, finished_goods_order_qty - coalesce(completion_qty, 0)) * bom_consumption * 1.1)
         - sum(completion_gross) AS diff
FROM demand_lines WHERE completion_gross IS NOT NULL
UNION ALL
SELECT 'ISSUANCE', count(*), sum(issuance_gross),
       sum(greatest(0, finished_goods_order_qty * bom_consumption * 1.1 - coalesce(issued_qty, 0))),
       sum(greatest(0, finished_goods_order_qty * bom_consumption * 1.1 - coalesce(issued_qty, 0)))
         - sum(issuance_gross)
FROM demand_lines WHERE issuance_gross IS NOT NULL
"""

# Complete reference statements of the audit jobs.
TOLERANCE_DISTRIBUTION_QUERY_SQL = TOLERANCE_DISTRIBUTION_SQL
TOLERANCE_SPREAD_QUERY_SQL = TOLERANCE_SPREAD_SQL
TOLERANCE_IMPACT_QUERY_SQL = chain(*DEMAND_STEPS, final=TOLERANCE_IMPACT_SQL)
MULTI_ORDER_MATERIALS_QUERY_SQL = chain(*DEMAND_STEPS, final=MULTI_ORDER_MATERIALS_SQL)
MODE_GROUP_DISTRIBUTION_QUERY_SQL = MODE_GROUP_DISTRIBUTION_SQL
DUPLICATE_AUDIT_QUERY_SQL = DUPLICATE_AUDIT_SQL
DEMAND_ISSUANCE_COVERAGE_QUERY_SQL = chain(*DEMAND_STEPS, final=DEMAND_ISSUANCE_COVERAGE_SQL)
ISSUANCE_VS_DEMAND_QUERY_SQL = chain(*DEMAND_STEPS, final=ISSUANCE_VS_DEMAND_SQL)
ISSUANCE_JOIN_FANOUT_QUERY_SQL = chain(*DEMAND_STEPS, final=ISSUANCE_JOIN_FANOUT_SQL)
SUPPLY_PER_MATERIAL_QUERY_SQL = chain(*BALANCE_STEPS, final=SUPPLY_PER_MATERIAL_SQL)
TOP_SHORTAGE_CANDIDATES_QUERY_SQL = chain(*BALANCE_STEPS, final=TOP_SHORTAGE_CANDIDATES_SQL)
ROUNDING_WASTE_QUERY_SQL = chain(*BALANCE_STEPS, final=ROUNDING_WASTE_SQL)
SNAPSHOT_TIMING_QUERY_SQL = SNAPSHOT_TIMING_SQL
SAMPLE_ORDERS_QUERY_SQL = SAMPLE_ORDERS_SQL
