"""Master data: materials, owners, suppliers, quotes and supplier choice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegboard.functions import fround, hash_id, owner_key
from pegboard.operators.dedup import keep_first
from pegboard.operators.merge import merge_upsert
from pegboard.plans.sqltext import chain
from pegboard.sources.tables import Tables

MATERIAL_ATTRIBUTES = ("bom_family", "pic", "main_group", "sub_group", "bom_description", "bom_unit")


def family_template(t: Tables) -> DataFrame:
    """Default owner, group, sub-group and unit per material family."""
    return t.materials.groupBy("bom_family").agg(
        F.min("pic").alias("pic"),
        F.min("main_group").alias("main_group"),
        F.min("sub_group").alias("sub_group"),
        F.min("bom_unit").alias("bom_unit"),
        F.count(F.lit(1)).alias("n_members"),
    )


FAMILY_TEMPLATE_SQL = """
SELECT bom_family, min(pic) AS pic, min(main_group) AS main_group,
       min(sub_group) AS sub_group, min(bom_unit) AS bom_unit, count(*) AS n_members
FROM materials GROUP BY bom_family
"""


def owner_name_groups(t: Tables) -> DataFrame:
    """Owner names that differ only in case, spaces and diacritics, grouped."""
    m = t.materials.select(
        owner_key("pic").alias("owner_key"), "pic",
        F.lower(F.trim("main_group")).alias("__group"),
    ).filter(F.col("owner_key").isNotNull())
    return m.groupBy("owner_key").agg(
        F.count(F.lit(1)).alias("n_materials"),
        F.array_sort(F.collect_set("pic")).alias("variants"),
        F.count_distinct("__group").alias("main_groups"),
    )


OWNER_NAME_GROUPS_SQL = """
SELECT owner_key, count(*) AS n_materials,
       list_sort(list_distinct(list(pic))) AS variants,
       count(DISTINCT lower(trim(main_group, ' '))) AS main_groups
FROM (SELECT *, nullif(replace(strip_accents(regexp_replace(lower(trim(pic, ' ')), ' +', ' ', 'g')),
                               'đ', 'd'), '') AS owner_key
      FROM materials)
WHERE owner_key IS NOT NULL
GROUP BY owner_key
"""


def supplier_master_merge(t: Tables) -> DataFrame:
    """Supplier ids grouped by name (case and outer spaces ignored, accents kept)."""
    s = t.suppliers.select(F.lower(F.trim("supplier_name")).alias("name_key"), "supplier_id")
    return s.groupBy("name_key").agg(
        F.min("supplier_id").alias("canonical_id"),
        F.count_distinct("supplier_id").alias("n_ids"),
        F.array_sort(F.collect_set("supplier_id")).alias("ids"),
    )


SUPPLIER_MASTER_MERGE_SQL = """
SELECT lower(trim(supplier_name, ' ')) AS name_key, min(supplier_id) AS canonical_id,
       count(DISTINCT supplier_id) AS n_ids, list_sort(list_distinct(list(supplier_id))) AS ids
FROM suppliers GROUP BY 1
"""


def merge_material_master(master: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert staged material rows into the master; every merged code becomes ACTIVE.

    Staged rows are reduced to one per code, preferring a row with a
    description and then the earliest one.
    """
    one = keep_first(
        staged, ["bom_update"],
        [F.col("bom_description").isNull().asc(), F.col("updated_at").asc()],
    )
    return merge_upsert(
        master, one.select("bom_update", *MATERIAL_ATTRIBUTES), ["bom_update"],
        update=list(MATERIAL_ATTRIBUTES),
        set_on_match={"bom_status": F.lit("ACTIVE")},
        set_on_insert={"bom_status": F.lit("ACTIVE")},
    )


MATERIAL_MASTER_COLUMNS = ["bom_update", *MATERIAL_ATTRIBUTES, "bom_status"]


def min_price_per_material(t: Tables) -> DataFrame:
    """Lowest positive quoted unit price per material (currency ignored)."""
    q = t.supplier_quotes.filter(F.col("unit_price") > 0)
    return q.groupBy("bom_update").agg(
        F.min("unit_price").alias("min_price"), F.count(F.lit(1)).alias("n_quotes")
    )


MIN_PRICE_PER_MATERIAL_SQL = """
SELECT bom_update, min(unit_price) AS min_price, count(*) AS n_quotes
FROM supplier_quotes WHERE unit_price > 0 GROUP BY bom_update
"""


def supplier_capacity(t: Tables) -> DataFrame:
    """Latest quote per (supplier, material) among quotes of known suppliers."""
    known = t.suppliers.select("supplier_id").distinct()
    q = t.supplier_quotes.join(known, "supplier_id", "left_semi")
    latest = keep_first(q, ["supplier_id", "bom_update"],
                        [F.col("updated_at").desc(), F.col("quote_id").desc()])
    return latest.select(
        F.concat(F.lit("CAP_"), hash_id(F.col("supplier_id"), F.col("bom_update"))).alias("capacity_id"),
        "supplier_id", "bom_update", "unit_price", "lead_time_days", "moq", "spq", "currency",
    )


def capacity_rejects(t: Tables) -> DataFrame:
    """Quotes refused by the capacity upsert, with the reason."""
    known = t.suppliers.select("supplier_id").distinct()
    q = t.supplier_quotes
    missing = q.filter(F.col("supplier_id").isNull()).withColumn("reject_reason", F.lit("MISSING_SUPPLIER_ID"))
    unknown = q.filter(F.col("supplier_id").isNotNull()).join(known, "supplier_id", "left_anti").withColumn(
        "reject_reason", F.lit("UNKNOWN_SUPPLIER")
    )
    return missing.unionByName(unknown)


SUPPLIER_CAPACITY_SQL = """
SELECT 'CAP_' || md5(coalesce(trim(upper(supplier_id), ' '), 'MISSING') || '|' ||
                     coalesce(trim(upper(bom_update), ' '), 'MISSING')) AS capacity_id,
       supplier_id, bom_update, unit_price, lead_time_days, moq, spq, currency
FROM (SELECT q.*, row_number() OVER (PARTITION BY q.supplier_id, q.bom_update
                                     ORDER BY q.updated_at DESC, q.quote_id DESC) AS rn
      FROM supplier_quotes q
      WHERE q.supplier_id IN (SELECT supplier_id FROM suppliers))
WHERE rn = 1
"""


def best_supplier(capacity: DataFrame) -> DataFrame:
    """``best_supplier_id`` per material, as in ``supplier_options``, without gathering all options."""
    offer = F.struct("unit_price", F.col("lead_time_days").isNull().alias("no_lead"), "lead_time_days", "supplier_id")
    return capacity.filter(F.col("unit_price") > 0).groupBy("bom_update").agg(F.min(offer)["supplier_id"].alias("best_supplier_id"))


def supplier_options(capacity: DataFrame) -> DataFrame:
    """Best supplier per material by price, then lead time (NULL last), then id,
    and the ordered list of all priced options."""
    c = capacity.filter(F.col("unit_price") > 0).select(
        "bom_update",
        F.struct(
            F.col("unit_price").alias("p"),
            F.col("lead_time_days").isNull().alias("no_lead"),
            F.col("lead_time_days").alias("lead"),
            F.col("supplier_id").alias("sid"),
        ).alias("o"),
    )
    g = c.groupBy("bom_update").agg(
        F.array_sort(F.collect_list("o")).alias("__opts"),
    )
    first = F.col("__opts")[0]
    return g.select(
        "bom_update",
        first["sid"].alias("best_supplier_id"),
        first["p"].alias("best_price"),
        F.size("__opts").cast("bigint").alias("n_options"),
        F.array_join(
            F.transform("__opts", lambda x: F.concat(x["sid"], F.lit(":"), F.format_string("%.2f", fround(x["p"], 2)))),
            " | ",
        ).alias("options"),
        first["lead"].alias("best_lead_time_days"),
    )


SUPPLIER_OPTIONS_COLUMNS = ["bom_update", "best_supplier_id", "best_price", "n_options", "options"]

SUPPLIER_OPTIONS_SQL = """
SELECT bom_update,
       arg_min(supplier_id, (unit_price, lead_time_days IS NULL, lead_time_days, supplier_id)) AS best_supplier_id,
       min(unit_price) AS best_price,
       count(*) AS n_options,
       string_agg(supplier_id || ':' || printf('%.2f', round(unit_price, 2)), ' | '
                  ORDER BY unit_price, lead_time_days IS NULL, lead_time_days, supplier_id) AS options,
       arg_min(lead_time_days, (unit_price, lead_time_days IS NULL, lead_time_days, supplier_id)) AS best_lead_time_days
FROM supplier_capacity WHERE unit_price > 0 GROUP BY bom_update
"""

MASTER_STEPS = (
    ("supplier_capacity", SUPPLIER_CAPACITY_SQL),
    ("supplier_options", SUPPLIER_OPTIONS_SQL),
)

# Complete reference statements of the master-data jobs.
FAMILY_TEMPLATE_QUERY_SQL = FAMILY_TEMPLATE_SQL
OWNER_NAME_GROUPS_QUERY_SQL = OWNER_NAME_GROUPS_SQL
SUPPLIER_MASTER_MERGE_QUERY_SQL = SUPPLIER_MASTER_MERGE_SQL
MIN_PRICE_PER_MATERIAL_QUERY_SQL = MIN_PRICE_PER_MATERIAL_SQL
SUPPLIER_CAPACITY_MERGE_QUERY_SQL = SUPPLIER_CAPACITY_SQL
SUPPLIER_OPTIONS_QUERY_SQL = chain(
    *MASTER_STEPS,
    final="SELECT bom_update, best_supplier_id, best_price, n_options, options FROM supplier_options",
)
