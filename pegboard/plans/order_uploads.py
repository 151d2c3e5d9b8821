"""Planner uploads of production orders: each uploaded row becomes a version of its order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegboard.functions import strip_whitespace

_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
_NAMED_MONTH = r"^(\d{2})-([a-z]{3})-(\d{4})$"
_DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4})$"

VERSION_COLUMNS = [
    "upload_id", "production_order_id", "vpo", "customer", "sku_code", "received_vpo_date",
    "finished_goods_order_qty", "request_factory_finished_date", "work_in_process_start_date",
    "completion_qty", "completion_percent", "data_state", "valid_from_ts", "valid_to_ts",
]


def typed_date(c: str) -> Column:
    """A date typed as 2025-07-01 (with or without a time), 01-Jul-2025 or 01/07/2025; anything else is NULL."""
    text = F.lower(strip_whitespace(c))
    iso = F.substring(text, 1, 10)
    month = F.lpad(F.array_position(F.array(*map(F.lit, _MONTHS)), F.regexp_extract(text, _NAMED_MONTH, 2)).cast("string"), 2, "0")
    named = F.concat_ws("-", F.regexp_extract(text, _NAMED_MONTH, 3), month, F.regexp_extract(text, _NAMED_MONTH, 1))
    day_first = F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1")
    written = (
        F.when(iso.rlike(r"^\d{4}-\d{2}-\d{2}$"), iso)
        .when(text.rlike(_NAMED_MONTH), named)
        .when(text.rlike(_DAY_FIRST), day_first)
    )
    return written.try_cast("date")


def typed_quantity(c: str) -> Column:
    """A plain decimal number, with or without commas; anything else is NULL."""
    text = F.regexp_replace(strip_whitespace(c), ",", "")
    return F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), text.try_cast("double"))


def order_versions(uploads: DataFrame, orders: DataFrame) -> DataFrame:
    """Every uploaded row as one version of its order, valid until the next one.

    A row without a finished quantity takes that of the version before it, the first one that of the
    order's active row. Copies of an upload count once; rows that name no order are left out.
    """
    active = orders.filter(F.col("valid_to_ts").isNull()).groupBy("production_order_id").agg(
        F.max(F.struct("valid_from_ts", "completion_qty"))["completion_qty"].alias("__before"))
    rows = uploads.dropDuplicates(["upload_id"]).filter(strip_whitespace("production_order_id") != "")
    order = Window.partitionBy("production_order_id").orderBy("uploaded_at", "upload_id")
    own = F.last("__own", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    quantity = F.col("finished_goods_order_qty")
    return rows.withColumns({
        **{c: typed_date(c) for c in ("received_vpo_date", "request_factory_finished_date", "work_in_process_start_date")},
        "finished_goods_order_qty": typed_quantity("finished_goods_order_qty"),
        "__own": typed_quantity("completion_qty"),
    }).join(active, "production_order_id", "left").withColumns({
        "completion_qty": F.coalesce(own, "__before", F.lit(0.0)),
        "data_state": F.lit("PROCESSING"),
        "valid_from_ts": F.col("uploaded_at"),
        "valid_to_ts": F.lead("uploaded_at").over(order),
    }).withColumn("completion_percent", F.when(quantity != 0, F.col("completion_qty") / quantity)).select(*VERSION_COLUMNS)


def apply_order_versions(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """The order table after the upload: older active versions end when the first new one starts."""
    starts = versions.groupBy("production_order_id").agg(F.min("valid_from_ts").alias("__until"))
    old = orders.join(starts, "production_order_id", "left").withColumn(
        "valid_to_ts", F.coalesce("valid_to_ts", "__until")).select(*orders.columns)
    new = versions.withColumn("updated_at", F.col("valid_from_ts"))
    return old.unionByName(new.select(*[c for c in orders.columns if c in new.columns]), allowMissingColumns=True)


DRAFT_COLUMNS = [
    "upload_id", "production_order_id", "vpo", "candidate_ids", "match_count", "due_date", "order_qty", "completion_qty", "completion_percent",
]


def order_drafts(uploads: DataFrame, status_rows: DataFrame) -> DataFrame:
    """Uploaded orders completed from the status sheet: missing order ids, confirmed due dates, quantities and progress.

    A row without order id takes that of the first status row (smallest ``feed_row_id``) of its customer order. All
    candidates are listed for the planner, who may know better. Ids are compared and returned upper-cased
    without outer spaces; blank ones match nothing.
    """
    key = lambda c: F.nullif(F.upper(strip_whitespace(c)), F.lit(""))
    status = status_rows.select("feed_row_id", "confirmed_ffd", key("vpo").alias("vpo"), key("id_ref").alias("id_ref")).where("id_ref IS NOT NULL")
    by_customer = status.where("vpo IS NOT NULL").groupBy("vpo").agg(
        F.array_sort(F.collect_set("id_ref")).alias("__ids"), F.min(F.struct("feed_row_id", "id_ref"))["id_ref"].alias("__first"))
    by_order = status.groupBy(F.col("id_ref").alias("production_order_id")).agg(
        F.min(F.struct("feed_row_id", "confirmed_ffd"))["confirmed_ffd"].alias("__confirmed"))
    rows = uploads.dropDuplicates(["upload_id"]).withColumns({
        "vpo": key("vpo"), "order_qty": typed_quantity("finished_goods_order_qty"),
        "completion_qty": F.coalesce(typed_quantity("completion_qty"), F.lit(0.0)),
    }).join(by_customer, "vpo", "left").withColumn("production_order_id", F.coalesce(key("production_order_id"), "__first"))
    return rows.join(by_order, "production_order_id", "left").withColumns({
        "candidate_ids": F.coalesce(F.array_join("__ids", ", "), F.lit("NO MATCH")),
        "match_count": F.coalesce(F.array_size("__ids"), F.lit(0)).cast("long"),
        "due_date": F.coalesce("__confirmed", typed_date("request_factory_finished_date")),
        "completion_percent": F.when(F.col("order_qty") != 0, F.col("completion_qty") / F.col("order_qty")),
    }).select(*DRAFT_COLUMNS)


ORDER_DRAFT_QUERY_SQL = r"""
WITH s AS (SELECT feed_row_id, confirmed_ffd, nullif(upper(trim(vpo)), '') AS vpo, nullif(upper(trim(id_ref)), '') AS id_ref FROM external_status),
u AS (
  SELECT upload_id, nullif(upper(trim(vpo)), '') AS vpo, nullif(upper(trim(production_order_id)), '') AS own, trim(request_factory_finished_date) AS d,
         try_cast(replace(trim(finished_goods_order_qty), ',', '') AS DOUBLE) AS qty,
         coalesce(try_cast(replace(trim(completion_qty), ',', '') AS DOUBLE), 0) AS done
  FROM (SELECT DISTINCT ON (upload_id) * FROM order_uploads)),
c AS (SELECT vpo, string_agg(DISTINCT id_ref, ', ' ORDER BY id_ref) AS ids, count(DISTINCT id_ref) AS n, arg_min(id_ref, feed_row_id) AS first_id
      FROM s WHERE id_ref IS NOT NULL AND vpo IS NOT NULL GROUP BY vpo),
f AS (SELECT * FROM s WHERE id_ref IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id_ref ORDER BY feed_row_id) = 1)
SELECT upload_id, coalesce(own, first_id) AS production_order_id, u.vpo, coalesce(ids, 'NO MATCH') AS candidate_ids, coalesce(n, 0) AS match_count,
       coalesce(f.confirmed_ffd, try_cast(CASE WHEN regexp_matches(d, '^\d{4}-\d\d-\d\d') THEN d[1:10] END AS DATE),
                CAST(try_strptime(d, ['%d-%b-%Y', '%d/%m/%Y']) AS DATE)) AS due_date,
       qty AS order_qty, done AS completion_qty, done / nullif(qty, 0) AS completion_percent
FROM u LEFT JOIN c ON u.vpo = c.vpo LEFT JOIN f ON f.id_ref = coalesce(own, first_id)
"""

ORDER_UPLOAD_APPLY_QUERY_SQL = r"""
WITH rows AS (
  SELECT DISTINCT ON (upload_id) * FROM order_uploads
  WHERE regexp_replace(production_order_id, '\s', '', 'g') <> ''),
typed AS (
  SELECT upload_id, production_order_id, vpo, customer, sku_code, uploaded_at,
         coalesce(try_cast(CASE WHEN regexp_matches(a, '^\d{4}-\d\d-\d\d') THEN a[1:10] END AS DATE),
                  CAST(try_strptime(a, ['%d-%b-%Y', '%d/%m/%Y']) AS DATE)) AS received_vpo_date,
         coalesce(try_cast(CASE WHEN regexp_matches(b, '^\d{4}-\d\d-\d\d') THEN b[1:10] END AS DATE),
                  CAST(try_strptime(b, ['%d-%b-%Y', '%d/%m/%Y']) AS DATE)) AS request_factory_finished_date,
         coalesce(try_cast(CASE WHEN regexp_matches(c, '^\d{4}-\d\d-\d\d') THEN c[1:10] END AS DATE),
                  CAST(try_strptime(c, ['%d-%b-%Y', '%d/%m/%Y']) AS DATE)) AS work_in_process_start_date,
         try_cast(replace(trim(finished_goods_order_qty), ',', '') AS DOUBLE) AS qty,
         try_cast(replace(trim(completion_qty), ',', '') AS DOUBLE) AS own
  FROM (SELECT *, trim(received_vpo_date) AS a, trim(request_factory_finished_date) AS b,
               trim(work_in_process_start_date) AS c FROM rows)),
active AS (
  SELECT production_order_id, completion_qty AS done FROM prod_orders WHERE valid_to_ts IS NULL
  QUALIFY row_number() OVER (PARTITION BY production_order_id ORDER BY valid_from_ts DESC, completion_qty DESC NULLS LAST) = 1),
carried AS (
  SELECT t.*, coalesce(last_value(own IGNORE NULLS) OVER w, done, 0) AS completion, lead(uploaded_at) OVER o AS until
  FROM typed t LEFT JOIN active USING (production_order_id)
  WINDOW o AS (PARTITION BY production_order_id ORDER BY uploaded_at, upload_id),
         w AS (PARTITION BY production_order_id ORDER BY uploaded_at, upload_id ROWS UNBOUNDED PRECEDING))
SELECT upload_id, production_order_id, vpo, customer, sku_code, received_vpo_date, qty AS finished_goods_order_qty,
       request_factory_finished_date, work_in_process_start_date, completion AS completion_qty,
       completion / nullif(qty, 0) AS completion_percent, 'PROCESSING' AS data_state, uploaded_at AS valid_from_ts,
       until AS valid_to_ts
FROM carried
"""
