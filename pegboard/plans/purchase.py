"""Purchase-order documents: consolidation of requisitions, direct uploads and the
external system's feed.

All three produce the same records: a PO header per document, PO lines, and
tracking rows (the ``po_lines`` table) that later feedback and balancing
read. Ids are deterministic hashes of the inputs, so running a step again
finds its own documents and inserts nothing twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegboard.functions import fround, is_packaging
from pegboard.operators.dedup import keep_first
from pegboard.operators.numbering import number_within
from pegboard.session import freeze

# Uploaded lines whose latest date lies this many days back or more are refused.
INJECTION_STALE_DAYS = 7
# Synced lines not seen by the external feed for this many days are reported.
UNSEEN_DAYS = 3
# Customer order of stock bought without an order.
GENERAL_STOCK = "GENERAL_STOCK"


@dataclass
class Documents:
    """Records written by one purchase step."""

    headers: DataFrame
    lines: DataFrame
    tracking: DataFrame
    report: DataFrame


def _blank_to_null(c) -> F.Column:
    c = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(c != "", c)


def supplier_by_name(suppliers: DataFrame) -> DataFrame:
    """Supplier id per folded supplier name; a name registered twice maps to the smallest id."""
    return suppliers.groupBy(F.lower(F.trim("supplier_name")).alias("__name")).agg(
        F.min("supplier_id").alias("__supplier_id")
    )


# --- consolidation of requisitions ------------------------------------------

CONSOLIDATED_LINE_COLUMNS = [
    "po_line_id", "po_document_id", "po_number_ref", "consolidation_batch_id", "supplier_id",
    "supplier_name", "line_number", "pic", "bom_update", "fulfillment_mode", "vpo", "date_code",
    "order_qty", "unit_price", "line_total", "system_suggested_requested_date", "buyer_requested_date",
    "pr_final_id", "po_due_date", "po_total_amount", "po_line_count",
]


@dataclass
class Consolidation:
    events: DataFrame
    headers: DataFrame
    lines: DataFrame
    links: DataFrame
    requisitions: DataFrame
    carts: DataFrame


def consolidate(requisitions: DataFrame, carts: DataFrame, suppliers: DataFrame, order_date: dt.date,
                now: dt.datetime, existing_headers: DataFrame | None = None,
                override_date: dt.date | None = None) -> Consolidation:
    """Turn carts of approved requisitions into draft PO documents.

    ``carts`` lists (cart_id, pr_final_id, target_supplier_id, buyer). A cart
    is refused as a whole when any of its requisitions is unknown, not OPEN
    or of another supplier. The batch id is a digest of the cart's
    requisition ids that does not depend on their order (count, xor and sum
    of 64-bit hashes), computed by aggregation so a cart of any size never
    has to be gathered in one place. Lines group requisitions by material,
    price, customer order and date code; line numbers follow customer order
    and material. A document id that already has a header is skipped.
    """
    ts = F.lit(now).cast("timestamp")
    rule = "MANUAL_OVERRIDE" if override_date is not None else "AUTO_GROUP"
    req = requisitions.select(*[F.col(c).alias(f"r_{c}") for c in requisitions.columns])
    # Cart checks, lines, links and the closed requisitions all read the cart
    # items, so they are computed once.
    items = freeze(carts.join(req, carts["pr_final_id"] == req["r_pr_final_id"], "left"))
    h = F.xxhash64("pr_final_id")
    bad = (
        F.col("r_pr_final_id").isNull()
        | (F.coalesce(F.col("r_consolidation_status"), F.lit("")) != "OPEN")
        | ~F.coalesce(F.col("r_supplier_id") == F.col("target_supplier_id"), F.lit(False))
    )
    per_cart = items.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("total_pr_count"),
        F.bit_xor(h).alias("__x"),
        F.sum(h.cast("decimal(38,0)")).alias("__s"),
        F.count_if(bad).alias("__bad"),
        F.min("target_supplier_id").alias("__sup"),
        F.countDistinct("target_supplier_id").alias("__n_sup"),
        F.min("buyer").alias("buyer"),
    )
    batch_id = F.md5(F.concat_ws(",", F.col("total_pr_count").cast("string"), F.col("__x").cast("string"),
                                 F.col("__s").cast("string")))
    cart = per_cart.select(
        "cart_id", "total_pr_count", "buyer", F.col("__sup").alias("supplier_id"),
        batch_id.alias("consolidation_batch_id"),
        ((F.col("__bad") == 0) & (F.col("__n_sup") == 1)).alias("__valid"),
    )
    day = order_date.strftime("%Y%m%d")
    cart = cart.withColumn(
        "po_document_id", F.md5(F.concat(F.col("supplier_id"), F.lit(order_date.isoformat()),
                                         F.col("consolidation_batch_id")))
    ).withColumn("po_number_ref", F.concat(F.lit(f"PO-{day}-"), F.col("consolidation_batch_id")))
    if existing_headers is not None:
        known = existing_headers.select(F.col("po_document_id").alias("__known")).distinct()
        cart = cart.join(known, cart["po_document_id"] == known["__known"], "left") \
            .withColumn("__exists", F.col("__known").isNotNull()).drop("__known")
    else:
        cart = cart.withColumn("__exists", F.lit(False))
    cart = cart.withColumn(
        "result",
        F.when(~F.col("__valid"), F.lit("REJECTED: requisitions must be OPEN and of one supplier"))
        .when(F.col("__exists"), F.lit("EXISTS"))
        .otherwise(F.lit("CONSOLIDATED")),
    )
    go = cart.filter(F.col("result") == "CONSOLIDATED").select(
        "cart_id", "consolidation_batch_id", "po_document_id", "po_number_ref", "buyer",
    )
    chosen = items.join(go.drop("buyer"), "cart_id", "inner")
    date_code = _blank_to_null("r_date_code")
    grouped = chosen.groupBy(
        "po_document_id", "po_number_ref", "consolidation_batch_id",
        F.col("r_bom_update").alias("bom_update"), F.col("r_final_unit_price").alias("unit_price"),
        F.col("r_vpo").alias("vpo"), date_code.alias("date_code"),
    ).agg(
        F.min("r_pic").alias("pic"),
        F.min("r_fulfillment_mode").alias("fulfillment_mode"),
        F.sum("r_qty_approved").alias("order_qty"),
        F.min("r_requested_delivery_date").alias("system_suggested_requested_date"),
        F.min("r_pr_final_id").alias("pr_final_id"),
    )
    lines = grouped.select(
        F.md5(F.concat_ws("", "po_document_id", "bom_update", F.col("unit_price").cast("string"),
                          F.coalesce("vpo", F.lit("")), F.coalesce("date_code", F.lit("NULL"))))
        .alias("po_line_id"),
        "*",
        (F.col("order_qty") * F.col("unit_price")).alias("line_total"),
        F.lit(override_date).cast("date").alias("buyer_requested_date"),
    )
    lines = number_within(lines, ["po_document_id"],
                          [F.col("vpo").asc_nulls_first(), F.col("bom_update"), F.col("unit_price"),
                           F.col("date_code").asc_nulls_first()])
    names = suppliers.groupBy(F.col("supplier_id").alias("__sid")).agg(F.min("supplier_name").alias("__sname"))
    pr_names = chosen.groupBy("po_document_id").agg(F.min("r_supplier_name").alias("__pr_name"))
    headers = (
        lines.groupBy("po_document_id", "po_number_ref", "consolidation_batch_id")
        .agg(F.sum("line_total").alias("total_amount"), F.count(F.lit(1)).alias("line_count"),
             F.min("system_suggested_requested_date").alias("__due"))
        .join(go.select("po_document_id", "buyer", F.col("cart_id").alias("__cart")), "po_document_id")
        .join(cart.select(F.col("cart_id").alias("__cart"), "supplier_id"), "__cart")
        .join(names, F.col("supplier_id") == F.col("__sid"), "left")
        .join(pr_names, "po_document_id", "left")
        .select(
            "po_document_id", "consolidation_batch_id", "supplier_id", "po_number_ref",
            F.lit(order_date).cast("date").alias("order_date"), F.lit("DRAFT").alias("po_status"),
            F.col("buyer").alias("created_by"), ts.alias("created_at"), "total_amount", "line_count",
            F.coalesce(F.lit(override_date).cast("date"), F.col("__due")).alias("po_due_date"),
            F.coalesce("__sname", "__pr_name").alias("supplier_name"),
        )
    )
    events = cart.filter(F.col("result") == "CONSOLIDATED").select(
        "consolidation_batch_id", F.col("buyer").alias("buyer_pic"), F.lit(rule).alias("consolidation_rule"),
        ts.alias("consolidated_at"), "total_pr_count", F.lit(1).alias("total_po_count"),
    )
    links = chosen.select(
        F.md5(F.concat("consolidation_batch_id", "pr_final_id")).alias("consolidation_link_id"),
        "consolidation_batch_id", "pr_final_id", "po_document_id",
        F.lit(rule).alias("consolidation_reason"), F.col("r_qty_approved").alias("qty_allocated_to_po"),
        ts.alias("linked_at"),
    )
    closed = chosen.select(F.col("pr_final_id").alias("__closed"), F.col("buyer").alias("__buyer")).distinct()
    reqs = requisitions.join(closed, requisitions["pr_final_id"] == closed["__closed"], "left")
    hit = F.col("__closed").isNotNull()
    new_reqs = reqs.select(*[
        (F.when(hit, F.lit("CONSOLIDATED")).otherwise(F.col(c)) if c == "consolidation_status"
         else F.when(hit, F.col("__buyer")).otherwise(F.col(c)) if c == "updated_by"
         else F.when(hit, ts).otherwise(F.col(c)) if c == "updated_at"
         else F.col(c)).cast(requisitions.schema[c].dataType).alias(c)
        for c in requisitions.columns
    ])
    return Consolidation(events, headers, lines, links, new_reqs,
                         cart.drop("__valid", "__exists"))


def consolidated_document_lines(c: Consolidation) -> DataFrame:
    """PO lines of the new documents with their header fields."""
    h = c.headers.select(
        "po_document_id", "supplier_id", "supplier_name", "po_due_date",
        F.col("total_amount").alias("po_total_amount"), F.col("line_count").alias("po_line_count"),
    )
    return c.lines.join(h, "po_document_id").select(*CONSOLIDATED_LINE_COLUMNS)


# --- direct upload of purchase orders ---------------------------------------

INJECTION_RESULT_COLUMNS = [
    "session_id", "row_number", "validation_status", "error_message", "resolved_supplier_id",
    "derived_fulfillment_mode", "derived_status", "generated_po_doc_id", "generated_po_line_id",
]


def validate_injection(staged: DataFrame, materials: DataFrame, suppliers: DataFrame,
                       today: dt.date | None = None) -> DataFrame:
    """Uploaded PO rows with their verdict (first failing rule) and derived fields.

    Rules in order: the material is a known ACTIVE code; the supplier name is
    known (trimmed, case-insensitive); quantity > 0 and price not negative;
    an owner is named; at least one date is given; the latest given date is
    within the last week of ``today`` (by default the day each row was
    uploaded, as a session is processed when it is uploaded). Valid rows get the supplier id, PRIVATE for
    packaging materials else PUBLIC, a status from what is filled in, and
    ids: one document per session and supplier name, one line per session,
    row and material.
    """
    code = F.trim(F.col("bom_update"))
    mats = materials.filter(F.col("bom_status") == "ACTIVE").select(
        F.col("bom_update").alias("__code"), F.col("main_group").alias("__group")
    ).dropDuplicates(["__code"])
    sup = supplier_by_name(suppliers)
    s = staged.join(mats, code == F.col("__code"), "left").join(
        sup, F.lower(F.trim(F.col("supplier_name"))) == F.col("__name"), "left"
    )
    latest = F.coalesce("current_eta", "agreed_delivery_date", "final_requested_delivery_date")
    day0 = F.lit(today).cast("date") if today is not None else F.to_date("uploaded_at")
    threshold = F.date_sub(day0, INJECTION_STALE_DAYS)
    qty, price = F.col("order_qty"), F.col("unit_price")
    error = (
        F.when(F.col("__code").isNull(), F.lit("UNKNOWN_MATERIAL"))
        .when(F.col("__supplier_id").isNull(), F.lit("UNKNOWN_SUPPLIER"))
        .when(qty.isNull() | (qty <= 0), F.lit("QUANTITY_NOT_POSITIVE"))
        .when(price < 0, F.lit("PRICE_NEGATIVE"))
        .when(_blank_to_null("pic").isNull(), F.lit("NO_OWNER"))
        .when(latest.isNull(), F.lit("NO_DATE"))
        .when(latest <= threshold, F.lit("DATES_PAST"))
    )
    ok = error.isNull()
    derived_status = (
        F.when(F.col("loaded_qty") > 0, F.lit("IN_TRANSIT"))
        .when(F.col("confirmed_qty").isNotNull() | F.col("agreed_delivery_date").isNotNull(), F.lit("CONFIRMED"))
        .otherwise(F.lit("ISSUED"))
    )
    return s.select(
        *staged.columns,
        F.when(ok, F.lit("VALIDATED")).otherwise(F.lit("ERROR")).alias("validation_status"),
        error.alias("error_message"),
        F.when(ok, F.col("__supplier_id")).alias("resolved_supplier_id"),
        F.when(ok, F.when(is_packaging(F.col("__group")), F.lit("PRIVATE")).otherwise(F.lit("PUBLIC")))
        .alias("derived_fulfillment_mode"),
        F.when(ok, derived_status).alias("derived_status"),
        F.when(ok, F.concat(F.lit("INJ_DOC_"), F.md5(F.concat_ws(
            "|", "session_id", F.lower(F.trim("supplier_name")))))).alias("generated_po_doc_id"),
        F.when(ok, F.concat(F.lit("INJ_LINE_"), F.md5(F.concat_ws(
            "|", "session_id", F.col("row_number").cast("string"), code)))).alias("generated_po_line_id"),
    )


def inject_purchase_orders(staged: DataFrame, materials: DataFrame, suppliers: DataFrame,
                           today: dt.date | None, now: dt.datetime, existing_headers: DataFrame | None = None,
                           existing_lines: DataFrame | None = None) -> Documents:
    """Headers, lines and tracking rows for the valid uploaded rows, and the per-row report.

    Lines are deduplicated on their generated id (latest upload wins);
    documents, lines and tracking rows that already exist are not inserted
    again. A row counts as COMMITTED once its line has a tracking row.
    """
    ts = F.lit(now).cast("timestamp")
    v = validate_injection(staged, materials, suppliers, today)
    valid = v.filter(F.col("validation_status") == "VALIDATED")
    latest = F.coalesce("current_eta", "agreed_delivery_date", "final_requested_delivery_date")
    day0 = F.lit(today).cast("date") if today is not None else F.to_date("uploaded_at")
    headers = valid.withColumn("__day", day0).groupBy("generated_po_doc_id", "resolved_supplier_id", "supplier_name", "session_id").agg(
        F.max("legacy_po_ref").alias("__ref"), F.max("original_order_date").alias("__odate"),
        F.sum(F.col("order_qty") * F.coalesce("unit_price", F.lit(0.0))).alias("total_amount"),
        F.count(F.lit(1)).alias("line_count"), F.min(latest).alias("po_due_date"),
        F.max("uploaded_by").alias("created_by"), F.max("__day").alias("__day"),
    ).select(
        F.col("generated_po_doc_id").alias("po_document_id"),
        F.concat(F.lit("INJ_SESSION_"), F.col("session_id")).alias("consolidation_batch_id"),
        F.col("resolved_supplier_id").alias("supplier_id"),
        F.initcap(F.trim("supplier_name")).alias("supplier_name"),
        F.coalesce("__ref", F.concat(F.lit("INJ-"), F.date_format("__day", "yyyyMMdd"), F.lit("-"),
                                     F.substring("generated_po_doc_id", 9, 32))).alias("po_number_ref"),
        F.coalesce("__odate", F.col("__day")).alias("order_date"),
        "total_amount", "line_count", "po_due_date",
        F.lit("ISSUED").alias("po_status"), F.lit("DIRECT_INJECTION").alias("po_origin"),
        "created_by", ts.alias("created_at"), ts.alias("issued_at"),
    )
    if existing_headers is not None:
        headers = headers.join(existing_headers.select("po_document_id"), "po_document_id", "left_anti")
    one = keep_first(valid, ["generated_po_line_id"],
                     [F.col("uploaded_at").desc(), F.col("row_number").desc()])
    vpo = F.coalesce(_blank_to_null("vpo"), F.lit(GENERAL_STOCK))
    lines = one.select(
        F.col("generated_po_line_id").alias("po_line_id"), F.col("generated_po_doc_id").alias("po_document_id"),
        F.initcap(F.trim("pic")).alias("pic"), F.trim("bom_update").alias("bom_update"),
        F.col("derived_fulfillment_mode").alias("fulfillment_mode"), "order_qty",
        F.coalesce("unit_price", F.lit(0.0)).alias("unit_price"),
        fround(F.col("order_qty") * F.coalesce("unit_price", F.lit(0.0)), 2).alias("line_total"),
        vpo.alias("vpo"), "po_line_note", latest.alias("system_suggested_requested_date"),
        F.col("row_number").alias("line_number"), ts.alias("created_at"),
    )
    tracking = one.select(
        F.col("generated_po_line_id").alias("po_line_id"), F.col("generated_po_doc_id").alias("po_document_id"),
        F.col("resolved_supplier_id").alias("supplier_id"), F.trim("bom_update").alias("bom_update"),
        F.col("derived_fulfillment_mode").alias("fulfillment_mode"), vpo.alias("vpo"),
        F.initcap(F.trim("pic")).alias("pic"), "po_line_note", "order_qty", "confirmed_qty", "loaded_qty",
        F.lit(None).cast("double").alias("actual_received_qty"),
        "final_requested_delivery_date", "agreed_delivery_date", "current_eta",
        F.lit(None).cast("date").alias("actual_arrival_date"),
        F.col("derived_status").alias("status"), F.lit(None).cast("string").alias("closure_reason"),
        F.lit(True).alias("is_active"), ts.alias("initialized_at"), F.col("uploaded_by").alias("updated_by"),
        ts.alias("updated_at"),
    )
    if existing_lines is not None:
        known = existing_lines.select("po_line_id")
        lines = lines.join(known, "po_line_id", "left_anti")
        tracking = tracking.join(known, "po_line_id", "left_anti")
    committed = v.withColumn(
        "validation_status",
        F.when(F.col("validation_status") == "VALIDATED", F.lit("COMMITTED")).otherwise(F.col("validation_status")),
    )
    return Documents(headers, lines, tracking, committed.select(*INJECTION_RESULT_COLUMNS))


# --- external system feed ----------------------------------------------------

HEADER_SCHEMA = (
    "po_document_id string, consolidation_batch_id string, supplier_id string, supplier_name string, "
    "po_number_ref string, order_date date, total_amount double, line_count long, po_due_date date, "
    "po_status string, po_origin string, created_by string, created_at timestamp, issued_at timestamp"
)


def empty_headers(spark) -> DataFrame:
    return spark.createDataFrame([], HEADER_SCHEMA)


def feed_ids(invoice: F.Column, code: F.Column) -> tuple[F.Column, F.Column]:
    """Document id from the invoice (letters and digits only, upper case) and line id
    from invoice and material."""
    inv = F.upper(F.regexp_replace(invoice, r"[^A-Za-z0-9]", ""))
    return (F.concat(F.lit("EXT_DOC_"), inv),
            F.concat(F.lit("EXT_LINE_"), F.md5(F.concat_ws("|", inv, code))))


def sync_external_feed(feed: DataFrame, tracking: DataFrame, headers: DataFrame, materials: DataFrame,
                       suppliers: DataFrame, quotes: DataFrame, now: dt.datetime,
                       session_id: str) -> tuple[DataFrame, DataFrame]:
    """One sync of the external system's PO feed into headers and tracking.

    Feed rows need a known ACTIVE material; the supplier is resolved by name
    (UNKNOWN otherwise), the price is the lowest positive quote of the
    material, the owner falls back to the material's owner. Rows of one line
    are summed (remarks joined, earliest required date). New lines are
    inserted ISSUED; existing ISSUED lines take the feed's quantity, dates,
    owner and new remarks; other active lines are only marked as seen.
    Headers of synced documents are inserted or refreshed with the line
    count, the amount and the feed's PO numbers. Returns the new tracking
    and header tables.
    """
    ts = F.lit(now).cast("timestamp")
    mats = materials.filter(F.col("bom_status") == "ACTIVE").select(
        F.col("bom_update").alias("__code"), F.col("pic").alias("__mpic"), F.col("main_group").alias("__group"),
    ).dropDuplicates(["__code"])
    price = quotes.filter(F.col("unit_price") > 0).groupBy(F.col("bom_update").alias("__pcode")).agg(
        F.min("unit_price").alias("__price")
    )
    doc_id, line_id = feed_ids(F.col("inv"), F.col("bom_code"))
    v = (
        feed.withColumn("__doc", doc_id).withColumn("__line", line_id)
        .join(mats, F.col("bom_code") == F.col("__code"), "inner")
        .join(supplier_by_name(suppliers), F.lower(F.trim("supplier_name")) == F.col("__name"), "left")
        .join(price, F.col("bom_code") == F.col("__pcode"), "left")
    )
    v = v.select(
        "__doc", "__line", "bom_code", "supplier_name", "po_number_ref", "gross_qty", "require_date", "eta",
        F.when(F.trim("remark") != "", F.col("remark")).alias("remark"),
        F.coalesce(_blank_to_null("pic"), F.col("__mpic"), F.lit("Unassigned")).alias("pic"),
        F.coalesce(F.col("__price"), F.lit(0.0)).alias("unit_price"),
        F.when(is_packaging(F.col("__group")), F.lit("PRIVATE")).otherwise(F.lit("PUBLIC")).alias("mode"),
        F.coalesce(F.col("__supplier_id"), F.lit("UNKNOWN")).alias("supplier_id"),
    )
    lines = v.groupBy("__line").agg(
        F.min("__doc").alias("__doc"), F.min("pic").alias("pic"),
        F.min("bom_code").alias("bom_code"), F.min("mode").alias("mode"),
        fround(F.sum("gross_qty"), 4).alias("gross_qty"), F.min("require_date").alias("require_date"),
        F.array_join(F.array_sort(F.collect_set("remark")), " | ").alias("remark"),
        F.max("eta").alias("eta"), F.min("supplier_id").alias("supplier_id"),
        F.min("unit_price").alias("unit_price"),
    ).withColumn("remark", F.when(F.col("remark") != "", F.col("remark")))
    t = tracking.select(*[F.col(c).alias(f"t_{c}") for c in tracking.columns])
    j = t.join(lines, F.col("t_po_line_id") == F.col("__line"), "full")
    in_t, in_f = F.col("t_po_line_id").isNotNull(), F.col("__line").isNotNull()
    issued = in_t & in_f & (F.col("t_status") == "ISSUED")
    seen = in_t & in_f & (F.col("t_status") != "ISSUED") & F.coalesce(F.col("t_is_active"), F.lit(False))
    new = ~in_t
    note = F.when(
        F.col("remark").isNotNull()
        & (F.col("t_po_line_note").isNull() | (F.instr(F.col("t_po_line_note"), F.col("remark")) == 0)),
        F.concat(F.coalesce(F.col("t_po_line_note"), F.lit("")), F.lit(" | "), F.col("remark")),
    ).otherwise(F.col("t_po_line_note"))

    def pick(c: str, on_new: F.Column, on_issued: F.Column | None = None) -> F.Column:
        tc = F.col(f"t_{c}")
        e = F.when(new, on_new)
        if on_issued is not None:
            e = e.when(issued, on_issued)
        return e.otherwise(tc).cast(tracking.schema[c].dataType).alias(c)

    out = []
    for c in tracking.columns:
        tc = F.col(f"t_{c}")
        if c == "po_line_id":
            out.append(F.coalesce(tc, F.col("__line")).alias(c))
        elif c == "po_document_id":
            out.append(pick(c, F.col("__doc")))
        elif c == "supplier_id":
            out.append(pick(c, F.col("supplier_id")))
        elif c == "bom_update":
            out.append(pick(c, F.col("bom_code")))
        elif c == "fulfillment_mode":
            out.append(pick(c, F.col("mode")))
        elif c == "order_qty":
            out.append(pick(c, F.col("gross_qty"), F.col("gross_qty")))
        elif c == "final_requested_delivery_date":
            out.append(pick(c, F.col("require_date"), F.coalesce(F.col("require_date"), tc)))
        elif c == "current_eta":
            out.append(pick(c, F.coalesce("eta", "require_date"), F.coalesce(F.col("eta"), F.col("require_date"), tc)))
        elif c == "status":
            out.append(pick(c, F.lit("ISSUED")))
        elif c == "is_active":
            out.append(pick(c, F.lit(True)))
        elif c == "po_line_note":
            out.append(pick(c, F.col("remark"), note))
        elif c == "last_seen_in_sync":
            out.append(F.when(new | issued | seen, ts).otherwise(tc).cast(tracking.schema[c].dataType).alias(c))
        elif c in ("updated_at", "initialized_at"):
            upd = new | issued if c == "updated_at" else new
            out.append(F.when(upd, ts).otherwise(tc).cast(tracking.schema[c].dataType).alias(c))
        elif c == "updated_by":
            out.append(F.when(new | issued, F.lit("EXTERNAL_SYNC")).otherwise(tc).alias(c))
        elif c == "pic":
            out.append(pick(c, F.col("pic"), F.col("pic")))
        else:
            out.append(F.when(new, F.lit(None)).otherwise(tc).cast(tracking.schema[c].dataType).alias(c))
    action = F.when(new, F.lit("INSERTED")).when(issued, F.lit("UPDATED")).when(seen, F.lit("SEEN"))
    new_tracking = j.select(*out, action.alias("sync_action"),
                            (F.col("__line").isNotNull()).alias("__synced"),
                            F.col("unit_price").alias("__price"))
    synced_docs = v.groupBy(F.col("__doc").alias("po_document_id")).agg(
        F.array_join(F.array_sort(F.collect_set(_blank_to_null("po_number_ref"))), ", ").alias("__refs"),
        F.min(F.initcap(F.trim("supplier_name"))).alias("__sname"),
        F.min("supplier_id").alias("__sid"),
        F.max("require_date").alias("__due"),
    )
    line_stats = new_tracking.filter(F.col("__synced")).groupBy("po_document_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(fround(F.col("order_qty") * F.coalesce("__price", F.lit(0.0)), 2)).alias("__amount"),
    )
    refreshed = synced_docs.join(line_stats, "po_document_id", "left")
    hj = headers.join(refreshed, "po_document_id", "full")
    in_h = F.col("po_status").isNotNull() | F.col("po_origin").isNotNull()
    in_r = F.col("__refs").isNotNull() | F.col("__sid").isNotNull()
    ext = F.coalesce(F.col("po_origin") == "EXTERNAL_SYNC", F.lit(False))
    hdr = []
    for c in headers.columns:
        hc = F.col(c)
        if c == "po_document_id":
            hdr.append(hc)
            continue
        val = {
            "consolidation_batch_id": F.lit(session_id), "supplier_id": F.col("__sid"),
            "supplier_name": F.col("__sname"), "po_number_ref": F.col("__refs"),
            "order_date": F.lit(now.date()).cast("date"), "total_amount": F.coalesce("__amount", F.lit(0.0)),
            "line_count": F.coalesce("__n", F.lit(0)), "po_due_date": F.col("__due"),
            "po_status": F.lit("ISSUED"), "po_origin": F.lit("EXTERNAL_SYNC"),
            "created_by": F.lit("EXTERNAL_SYNC"), "created_at": ts, "issued_at": ts,
        }.get(c, F.lit(None))
        refresh = {"po_number_ref": F.col("__refs"), "line_count": F.coalesce("__n", F.lit(0)),
                   "total_amount": F.coalesce("__amount", F.lit(0.0))}.get(c)
        e = F.when(~in_h & in_r, val)
        if refresh is not None:
            e = e.when(in_h & in_r & ext, refresh)
        hdr.append(e.otherwise(hc).cast(headers.schema[c].dataType).alias(c))
    new_headers = hj.select(*hdr)
    return new_tracking.drop("__synced", "__price"), new_headers


def unseen_lines(tracking: DataFrame, headers: DataFrame, now: dt.datetime) -> DataFrame:
    """Active lines of externally synced documents not seen for ``UNSEEN_DAYS`` days."""
    cutoff = F.lit(now - dt.timedelta(days=UNSEEN_DAYS)).cast("timestamp")
    ext = headers.filter(F.col("po_origin") == "EXTERNAL_SYNC").select("po_document_id", "supplier_name")
    return (
        tracking.join(ext, "po_document_id")
        .filter(F.coalesce(F.col("is_active"), F.lit(False))
                & ~F.col("status").isin("ARRIVED", "CANCELLED", "ASSUMED_RECEIVED")
                & (F.col("last_seen_in_sync").isNull() | (F.col("last_seen_in_sync") < cutoff)))
        .select("po_line_id", "po_document_id", "bom_update", "supplier_name", "status", "last_seen_in_sync")
    )
