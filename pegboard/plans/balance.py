"""Nightly balancing: stock, supply stack, FIFO pegging, shortages, ledger.

Public (poolable) demand of a material is served first-in first-out from the
material's stock and open purchase-order lines; private (order-specific)
demand is netted against the purchase lines bought for its customer order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegboard.functions import (
    bq_greatest,
    bq_least,
    clean_material_code,
    first_non_null,
    fround,
    is_packaging,
    utc_date,
)
from pegboard.operators.fifo import overlap_pairs, running_intervals
from pegboard.plans.demand import DEFAULT_AS_OF, DEMAND_STEPS, demand_lines, issued_state
from pegboard.plans.sqltext import chain
from pegboard.session import freeze
from pegboard.sources.tables import Tables

SUPPLY_STATUSES = ("ISSUED", "CONFIRMED", "DELAYED", "IN_TRANSIT", "ARRIVED")
ON_WAY_STATUSES = ("ISSUED", "CONFIRMED", "DELAYED", "IN_TRANSIT")
# Supply date used when no stock count exists at all.
NO_STOCK_DATE = dt.date(1990, 1, 1)
# Supply ids longer than this are order-specific reservations.
HARD_RESERVE_ID_LENGTH = 20


class EmptyStockBatch(RuntimeError):
    """The latest stock-count batch has no usable row; the old stock stays."""


def _po_qty(prefix: str = "") -> F.Column:
    return first_non_null(
        f"{prefix}actual_received_qty", f"{prefix}loaded_qty",
        f"{prefix}confirmed_qty", f"{prefix}order_qty",
    )


def line_date(prefix: str = "") -> F.Column:
    """When a purchase line arrives, by the latest news."""
    return first_non_null(
        f"{prefix}actual_arrival_date", f"{prefix}current_eta",
        f"{prefix}agreed_delivery_date", f"{prefix}final_requested_delivery_date",
    )


def latest_stock_batch(t: Tables) -> DataFrame:
    """One-row frame with the batch id of the most recent stock-count row."""
    return t.stock_counts.agg(
        F.max_by("upload_batch_id", F.struct("uploaded_at", "upload_batch_id"))
        .alias("upload_batch_id")
    )


def stock_reset(t: Tables) -> DataFrame:
    """Stock table rebuilt from the latest stock-count batch, summed per code as stored."""
    batch = latest_stock_batch(t)
    rows = t.stock_counts.join(F.broadcast(batch), "upload_batch_id", "left_semi").filter(
        F.col("raw_bom_update").isNotNull() & (F.col("raw_bom_update") != "")
    )
    grouped = rows.groupBy(F.col("raw_bom_update").alias("bom_update")).agg(
        F.sum("raw_qty").alias("inventory_qty"),
        F.max("extracted_snapshot_date").alias("__extracted"),
        F.max("uploaded_at").alias("__last_upload"),
    )
    snap = F.coalesce(F.col("__extracted"), utc_date("__last_upload"))
    mats = t.materials.select("bom_update", "main_group")
    return grouped.join(mats, "bom_update", "left").select(
        # The code as stored: codes that differ in spaces or case are stocks of their own.
        F.concat(F.lit("STK_"), F.md5(F.concat_ws("|", "bom_update", snap.cast("string")))).alias("stock_id"),
        "bom_update",
        "inventory_qty",
        snap.alias("snapshot_date"),
        F.when(is_packaging("main_group"), F.lit("PRIVATE")).otherwise(F.lit("PUBLIC"))
        .alias("fulfillment_mode"),
    )


def stock_reset_checked(t: Tables) -> DataFrame:
    """``stock_reset`` that refuses an empty batch instead of wiping the stock."""
    stock = stock_reset(t)
    if stock.isEmpty():
        raise EmptyStockBatch("latest stock-count batch has no usable row")
    return stock


STOCK_RESET_SQL = """
SELECT 'STK_' || md5(bom_update || '|' || CAST(snapshot_date AS VARCHAR)) AS stock_id,
       bom_update, inventory_qty, snapshot_date,
       CASE WHEN lower(trim(main_group, ' ')) = 'bao bì' THEN 'PRIVATE' ELSE 'PUBLIC' END AS fulfillment_mode
FROM (
  SELECT g.bom_update, g.inventory_qty,
         coalesce(g.extracted, CAST(g.last_upload AT TIME ZONE 'UTC' AS DATE)) AS snapshot_date,
         m.main_group
  FROM (
    SELECT raw_bom_update AS bom_update, sum(raw_qty) AS inventory_qty,
           max(extracted_snapshot_date) AS extracted, max(uploaded_at) AS last_upload
    FROM stock_counts
    WHERE upload_batch_id = (SELECT upload_batch_id FROM stock_counts
                             ORDER BY uploaded_at DESC, upload_batch_id DESC LIMIT 1)
      AND raw_bom_update IS NOT NULL AND raw_bom_update <> ''
    GROUP BY raw_bom_update) g
  LEFT JOIN materials m ON g.bom_update = m.bom_update
)
"""


def supply_stack(t: Tables, stock: DataFrame | None = None) -> DataFrame:
    """Public supply: positive public stock plus open public PO lines due after the last count."""
    stock = stock if stock is not None else stock_reset(t)
    stock_rows = stock.filter(
        (F.col("fulfillment_mode") == "PUBLIC") & (F.col("inventory_qty") > 0)
    ).select(
        F.lit("STOCK").alias("source_type"),
        F.col("stock_id").alias("unified_id"),
        "bom_update",
        F.col("inventory_qty").alias("qty_available"),
        F.col("snapshot_date").alias("supply_date"),
    )
    last_count = stock.agg(
        F.coalesce(F.max("snapshot_date"), F.lit(NO_STOCK_DATE)).alias("__last_count")
    )
    po = t.po_lines.filter(
        F.col("is_active")
        & F.col("status").isin(*SUPPLY_STATUSES)
        & (F.col("fulfillment_mode") == "PUBLIC")
    ).select(
        F.lit("PO").alias("source_type"),
        F.col("po_line_id").alias("unified_id"),
        "bom_update",
        _po_qty().alias("qty_available"),
        line_date().alias("supply_date"),
    )
    # The last count date is a one-row aggregate: a broadcast of fixed size.
    po = po.crossJoin(F.broadcast(last_count)).filter(
        F.col("supply_date") > F.col("__last_count")
    ).drop("__last_count")
    return stock_rows.unionByName(po)


SUPPLY_STACK_SQL = """
SELECT 'STOCK' AS source_type, stock_id AS unified_id, bom_update,
       inventory_qty AS qty_available, snapshot_date AS supply_date
FROM stock_reset
WHERE fulfillment_mode = 'PUBLIC' AND inventory_qty > 0
UNION ALL
SELECT 'PO', po_line_id, bom_update,
       coalesce(actual_received_qty, loaded_qty, confirmed_qty, order_qty),
       coalesce(actual_arrival_date, current_eta, agreed_delivery_date, final_requested_delivery_date)
FROM po_lines
WHERE is_active AND status IN ('ISSUED', 'CONFIRMED', 'DELAYED', 'IN_TRANSIT', 'ARRIVED')
  AND fulfillment_mode = 'PUBLIC'
  AND coalesce(actual_arrival_date, current_eta, agreed_delivery_date, final_requested_delivery_date)
      > (SELECT coalesce(max(snapshot_date), DATE '1990-01-01') FROM stock_reset)
"""


def fifo_pegging(demand: DataFrame, supply: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Quantity each public supply row covers of each public demand row, FIFO per material.

    ``by`` names extra key columns present on both sides (e.g. a run date when
    several runs are balanced in one job); FIFO then runs per (by, material).
    """
    by = list(by)
    key = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in by],
                      clean_material_code("bom_update")) if by else clean_material_code("bom_update")
    d = demand.filter(
        (F.col("fulfillment_mode") == "PUBLIC") & F.col("gross_demand_qty").isNotNull()
    ).select(
        key.alias("__key"), *by,
        clean_material_code("bom_update").alias("material"),
        "demand_id", "vpo", "requested_delivery_date", "gross_demand_qty",
    )
    s = supply.filter(F.col("qty_available") > 0).select(
        key.alias("__key"),
        F.col("unified_id").alias("supply_source_id"),
        "supply_date", "qty_available",
    )
    d = running_intervals(d, "__key", "requested_delivery_date", "demand_id",
                          "gross_demand_qty", "d_start", "d_end")
    s = running_intervals(s, "__key", "supply_date", "supply_source_id",
                          "qty_available", "s_start", "s_end")
    pairs = overlap_pairs(d, s, "__key", "d_start", "d_end", "s_start", "s_end",
                          "gross_demand_qty", "qty_available")
    allocated = bq_greatest(
        F.lit(0.0),
        bq_least(F.col("s_end"), F.col("d_end")) - bq_greatest(F.col("s_start"), F.col("d_start")),
    )
    return pairs.select(
        *by,
        "demand_id",
        "supply_source_id",
        F.col("material").alias("bom_update"),
        "vpo",
        allocated.alias("allocated_qty"),
        F.when(F.length("supply_source_id") > HARD_RESERVE_ID_LENGTH, F.lit("HARD_RESERVE"))
        .otherwise(F.lit("SOFT")).alias("pegging_type"),
    )


FIFO_PEGGING_SQL = """
WITH s AS (
  SELECT trim(replace(bom_update, chr(13), ''), ' ') AS material, unified_id AS supply_source_id,
         sum(qty_available) OVER (PARTITION BY trim(replace(bom_update, chr(13), ''), ' ')
                                  ORDER BY supply_date ASC NULLS FIRST, unified_id ASC) AS s_end,
         qty_available
  FROM supply_stack WHERE qty_available > 0),
d AS (
  SELECT trim(replace(bom_update, chr(13), ''), ' ') AS material, demand_id, vpo,
         sum(gross_demand_qty) OVER (PARTITION BY trim(replace(bom_update, chr(13), ''), ' ')
                                     ORDER BY requested_delivery_date ASC NULLS FIRST, demand_id ASC) AS d_end,
         gross_demand_qty
  FROM demand_lines WHERE fulfillment_mode = 'PUBLIC' AND gross_demand_qty IS NOT NULL)
SELECT d.demand_id, s.supply_source_id, d.material AS bom_update, d.vpo,
       greatest(0, least(s.s_end, d.d_end) - greatest(s.s_end - s.qty_available, d.d_end - d.gross_demand_qty)) AS allocated_qty,
       CASE WHEN length(s.supply_source_id) > 20 THEN 'HARD_RESERVE' ELSE 'SOFT' END AS pegging_type
FROM d JOIN s ON d.material = s.material
 AND s.s_end - s.qty_available < d.d_end AND s.s_end > d.d_end - d.gross_demand_qty
"""


def public_shortage(demand: DataFrame, pegs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Net shortage of each public demand row after pegging (rows > 0 only)."""
    by = list(by)
    alloc = pegs.groupBy(*by, "demand_id").agg(F.sum("allocated_qty").alias("__alloc"))
    d = demand.filter(F.col("fulfillment_mode") == "PUBLIC")
    a = F.coalesce(F.col("__alloc"), F.lit(0.0))
    out = d.join(alloc, [*by, "demand_id"], "left").select(
        *by, "demand_id", "vpo", "bom_update", "main_group", "requested_delivery_date",
        (F.col("gross_demand_qty") - a).alias("net_shortage_qty"),
        bq_greatest(F.lit(0.0), F.col("completion_gross") - a).alias("shortage_completion"),
        bq_greatest(F.lit(0.0), F.col("issuance_gross") - a).alias("shortage_issuance"),
    )
    return out.filter(F.col("net_shortage_qty") > 0)


PUBLIC_SHORTAGE_SQL = """
SELECT d.demand_id, d.vpo, d.bom_update, d.main_group, d.requested_delivery_date,
       d.gross_demand_qty - coalesce(a.alloc, 0) AS net_shortage_qty,
       CASE WHEN d.completion_gross IS NULL THEN NULL
            ELSE greatest(0, d.completion_gross - coalesce(a.alloc, 0)) END AS shortage_completion,
       CASE WHEN d.issuance_gross IS NULL THEN NULL
            ELSE greatest(0, d.issuance_gross - coalesce(a.alloc, 0)) END AS shortage_issuance
FROM demand_lines d
LEFT JOIN (SELECT demand_id, sum(allocated_qty) AS alloc FROM fifo_pegging GROUP BY demand_id) a
  ON d.demand_id = a.demand_id
WHERE d.fulfillment_mode = 'PUBLIC' AND d.gross_demand_qty - coalesce(a.alloc, 0) > 0
"""


def existing_private_supply(t: Tables) -> DataFrame:
    """Order-specific purchase lines in force, keyed by customer order and material."""
    return t.po_lines.filter(
        (F.col("fulfillment_mode") == "PRIVATE")
        & F.col("is_active")
        & (F.col("status") != "CANCELLED")
    ).withColumns({"__vpo_key": F.coalesce("vpo", F.lit("")), "__bom_key": F.coalesce("bom_update", F.lit(""))})


def private_supply(t: Tables) -> DataFrame:
    """Purchase supply already bought for each (customer order, material)."""
    return existing_private_supply(t).groupBy("__vpo_key", "__bom_key").agg(F.sum(_po_qty()).alias("existing_supply_qty"))


def private_shortage(t: Tables, demand: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Net shortage of order-specific demand against its own purchase supply (> 0 only)."""
    by = list(by)
    d = demand.filter(F.col("fulfillment_mode") == "PRIVATE").withColumn(
        "__vpo_key", F.coalesce(F.col("vpo"), F.lit(""))
    ).withColumn("__bom_key", F.coalesce(F.col("bom_update"), F.lit("")))
    out = d.join(private_supply(t), ["__vpo_key", "__bom_key"], "left").select(
        *by, "demand_id", "vpo", "bom_update", "requested_delivery_date",
        "existing_supply_qty",
        fround(
            F.col("gross_demand_qty") - F.coalesce(F.col("existing_supply_qty"), F.lit(0.0)), 4
        ).alias("net_shortage_qty"),
        "main_group", "completion_gross", "issuance_gross",
    )
    return out.filter(F.col("net_shortage_qty") > 0)


PRIVATE_SHORTAGE_SQL = """
SELECT d.demand_id, d.vpo, d.bom_update, d.requested_delivery_date, s.existing_supply_qty,
       round(d.gross_demand_qty - coalesce(s.existing_supply_qty, 0), 4) AS net_shortage_qty,
       d.main_group, d.completion_gross, d.issuance_gross
FROM demand_lines d
LEFT JOIN (
  SELECT coalesce(vpo, '') AS vpo_key, coalesce(bom_update, '') AS bom_key,
         sum(coalesce(actual_received_qty, loaded_qty, confirmed_qty, order_qty)) AS existing_supply_qty
  FROM po_lines
  WHERE fulfillment_mode = 'PRIVATE' AND is_active AND status <> 'CANCELLED'
  GROUP BY 1, 2) s
  ON coalesce(d.vpo, '') = s.vpo_key AND coalesce(d.bom_update, '') = s.bom_key
WHERE d.fulfillment_mode = 'PRIVATE'
  AND round(d.gross_demand_qty - coalesce(s.existing_supply_qty, 0), 4) > 0
"""

PRIVATE_SHORTAGE_COLUMNS = [
    "demand_id", "vpo", "bom_update", "requested_delivery_date",
    "existing_supply_qty", "net_shortage_qty",
]
PUBLIC_SHORTAGE_COLUMNS = [
    "demand_id", "vpo", "bom_update", "main_group", "requested_delivery_date",
    "net_shortage_qty", "shortage_completion", "shortage_issuance",
]


def draft_pr_id(demand_id: F.Column, mode: F.Column) -> F.Column:
    """Purchase-request draft id; distinct (demand, mode) pairs give distinct ids."""
    return F.concat(
        F.lit("PRD_"),
        F.md5(F.concat_ws("|", F.coalesce(demand_id, F.lit("")), F.coalesce(mode, F.lit("")))),
    )


def shortage_draft(public: DataFrame, private: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Union of public and private shortages as purchase-request drafts."""
    by = list(by)
    pub = public.select(
        *by, "demand_id", "vpo", "bom_update", "requested_delivery_date", "net_shortage_qty",
        "main_group",
        F.col("shortage_completion").alias("completion_gross_net"),
        F.col("shortage_issuance").alias("issuance_gross_net"),
    ).withColumn("fulfillment_mode", F.lit("PUBLIC"))
    a = F.coalesce(F.col("existing_supply_qty"), F.lit(0.0))
    priv = private.select(
        *by, "demand_id", "vpo", "bom_update", "requested_delivery_date", "net_shortage_qty",
        "main_group",
        fround(F.col("completion_gross") - a, 4).alias("completion_gross_net"),
        fround(F.col("issuance_gross") - a, 4).alias("issuance_gross_net"),
    ).withColumn("fulfillment_mode", F.lit("PRIVATE"))
    both = pub.unionByName(priv)
    return both.select(
        *by,
        draft_pr_id(F.col("demand_id"), F.col("fulfillment_mode")).alias("draft_pr_id"),
        "demand_id", "vpo", "bom_update", "fulfillment_mode", "requested_delivery_date",
        "net_shortage_qty", "main_group",
        F.col("completion_gross_net").alias("shortage_completion"),
        F.col("issuance_gross_net").alias("shortage_issuance"),
    )


DRAFT_COLUMNS = [
    "draft_pr_id", "demand_id", "vpo", "bom_update", "fulfillment_mode",
    "requested_delivery_date", "net_shortage_qty",
]

SHORTAGE_DRAFT_SQL = """
SELECT 'PRD_' || md5(demand_id || '|PUBLIC') AS draft_pr_id, demand_id, vpo, bom_update,
       'PUBLIC' AS fulfillment_mode, requested_delivery_date, net_shortage_qty
FROM public_shortage
UNION ALL
SELECT 'PRD_' || md5(demand_id || '|PRIVATE'), demand_id, vpo, bom_update,
       'PRIVATE', requested_delivery_date, net_shortage_qty
FROM private_shortage
"""


def ledger_rows(demand: DataFrame, draft: DataFrame, run_date: dt.date | None,
                run_source: str = "NIGHTLY", by: Sequence[str] = ()) -> DataFrame:
    """Every demand row of the run with gross, allocated and net quantities.

    Copies of a demand row carry the same shortage, so the shortage looked up
    per demand id is its largest value and never multiplies ledger rows.
    With ``run_date`` None the rows' own ``run_date`` column is the ledger date.
    """
    by = list(by)
    net = draft.groupBy(*by, "demand_id").agg(F.max("net_shortage_qty").alias("__net"))
    n = F.coalesce(F.col("__net"), F.lit(0.0))
    date = F.lit(run_date).cast("date") if run_date is not None else F.col("run_date")
    return demand.join(net, [*by, "demand_id"], "left").select(
        date.alias("ledger_date"),
        F.lit(run_source).alias("run_source"),
        "demand_id", "vpo", "bom_update", "main_group", "fulfillment_mode",
        "calc_method_used", "gross_demand_qty",
        (F.col("gross_demand_qty") - n).alias("allocated_qty"),
        n.alias("net_shortage_qty"),
        (n > 0).alias("has_shortage"),
        "completion_gross", "issuance_gross", "has_issuance_data",
    )


LEDGER_COLUMNS = [
    "ledger_date", "run_source", "demand_id", "vpo", "bom_update", "main_group",
    "fulfillment_mode", "calc_method_used", "gross_demand_qty", "allocated_qty",
    "net_shortage_qty", "has_shortage",
]

LEDGER_APPEND_SQL = """
SELECT DATE '2026-12-31' AS ledger_date, 'NIGHTLY' AS run_source, d.demand_id, d.vpo,
       d.bom_update, d.main_group, d.fulfillment_mode, d.calc_method_used, d.gross_demand_qty,
       d.gross_demand_qty - coalesce(n.net, 0) AS allocated_qty,
       coalesce(n.net, 0) AS net_shortage_qty, coalesce(n.net, 0) > 0 AS has_shortage,
       d.completion_gross, d.issuance_gross, d.has_issuance_data
FROM demand_lines d
LEFT JOIN (SELECT demand_id, max(net_shortage_qty) AS net FROM shortage_draft GROUP BY demand_id) n
  ON d.demand_id = n.demand_id
"""


class BalanceRun:
    """All frames of one balancing run, built lazily over one frozen demand snapshot.

    Demand, stock, supply, pegs and the shortage draft are each frozen once
    (see ``pegboard.session.freeze``), so every later step of the run reads
    the same rows and no step re-plans the steps before it.
    """

    def __init__(self, t: Tables, as_of: dt.date = DEFAULT_AS_OF,
                 run_date: dt.date | None = None, run_source: str = "NIGHTLY",
                 demand: DataFrame | None = None):
        self.t = t
        self.as_of = as_of
        self.run_date = run_date or as_of
        self.run_source = run_source
        self._demand = demand

    @cached_property
    def issued(self) -> DataFrame:
        return freeze(issued_state(self.t))

    @cached_property
    def demand(self) -> DataFrame:
        d = self._demand if self._demand is not None else demand_lines(
            self.t, self.as_of, issued=self.issued
        )
        return freeze(d)

    @cached_property
    def stock(self) -> DataFrame:
        return freeze(stock_reset(self.t))

    @cached_property
    def supply(self) -> DataFrame:
        return supply_stack(self.t, self.stock)

    @cached_property
    def pegs(self) -> DataFrame:
        return freeze(fifo_pegging(self.demand, self.supply))

    @cached_property
    def public(self) -> DataFrame:
        return public_shortage(self.demand, self.pegs)

    @cached_property
    def private(self) -> DataFrame:
        return private_shortage(self.t, self.demand)

    @cached_property
    def draft(self) -> DataFrame:
        return freeze(shortage_draft(self.public, self.private))

    @cached_property
    def shortages(self) -> DataFrame:
        return shortage_rows(self.public, self.private)

    def ledger(self) -> DataFrame:
        return ledger_rows(self.demand, self.draft, self.run_date, self.run_source)


SHORTAGE_ROWS_SQL = """
SELECT demand_id, vpo, bom_update, requested_delivery_date, net_shortage_qty, 'PUBLIC' AS fulfillment_mode
FROM public_shortage
UNION ALL
SELECT demand_id, vpo, bom_update, requested_delivery_date, net_shortage_qty, 'PRIVATE'
FROM private_shortage
"""


def shortage_rows(public: DataFrame, private: DataFrame) -> DataFrame:
    """Public and private shortage rows together, tagged with their mode."""
    cols = ["demand_id", "vpo", "bom_update", "requested_delivery_date", "net_shortage_qty"]
    return public.select(*cols, F.lit("PUBLIC").alias("fulfillment_mode")).unionByName(
        private.select(*cols, F.lit("PRIVATE").alias("fulfillment_mode"))
    )


BALANCE_STEPS = DEMAND_STEPS + (
    ("stock_reset", STOCK_RESET_SQL),
    ("supply_stack", SUPPLY_STACK_SQL),
    ("fifo_pegging", FIFO_PEGGING_SQL),
    ("public_shortage", PUBLIC_SHORTAGE_SQL),
    ("private_shortage", PRIVATE_SHORTAGE_SQL),
    ("shortage_draft", SHORTAGE_DRAFT_SQL),
    ("shortage_rows", SHORTAGE_ROWS_SQL),
)

# Complete reference statements of the balancing jobs.

STOCK_RESET_QUERY_SQL = chain(*BALANCE_STEPS, final="SELECT * FROM stock_reset")
SUPPLY_STACK_QUERY_SQL = chain(*BALANCE_STEPS, final="SELECT * FROM supply_stack")
FIFO_PEGGING_QUERY_SQL = chain(*BALANCE_STEPS, final="SELECT * FROM fifo_pegging")
PUBLIC_SHORTAGE_QUERY_SQL = chain(*BALANCE_STEPS, final="SELECT * FROM public_shortage")
PRIVATE_SHORTAGE_QUERY_SQL = chain(
    *BALANCE_STEPS, final=f"SELECT {', '.join(PRIVATE_SHORTAGE_COLUMNS)} FROM private_shortage"
)
NIGHTLY_BALANCING_QUERY_SQL = chain(*BALANCE_STEPS, final="SELECT * FROM shortage_draft")
LEDGER_APPEND_QUERY_SQL = chain(
    *BALANCE_STEPS, ("ledger", LEDGER_APPEND_SQL), final=f"SELECT {', '.join(LEDGER_COLUMNS)} FROM ledger"
)
