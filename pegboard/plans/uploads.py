"""Planner uploads of BOM lines: staging, validation, batch gate and repairs.

Uploaded lines arrive as text. They are cleaned and validated against the
material master (staging), then each upload batch replaces the active lines
of the orders it names (batch gate, an SCD2 change). Lines whose material is
unknown are kept as failures, produce placeholder master rows, mark their
order partially released, and are promoted later once the master knows them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegboard.functions import (
    clean_order_id,
    hash_id,
    is_packaging,
    parse_decimal,
    strip_whitespace,
)
from pegboard.operators.dedup import keep_first
from pegboard.operators.numbering import number_within
from pegboard.plans.sqltext import chain
from pegboard.session import freeze
from pegboard.sources.releases import Releases
from pegboard.sources.tables import Tables

STAGING_COLUMNS = [
    "upload_id", "upload_batch_id", "staging_id", "production_order_id", "bom_update",
    "bom_consumption", "bom_tolerance", "order_list_note", "uploaded_at", "validation_status",
]
GATE_COLUMNS = [
    "production_order_id", "bom_update", "bom_consumption", "bom_tolerance",
    "fulfillment_mode", "order_list_note", "upload_batch_id",
]


def stage_lines(uploads: DataFrame, materials: DataFrame) -> DataFrame:
    """Clean every uploaded line and mark it PASS (known material) or FAIL."""
    known = materials.select(F.col("bom_update").alias("__known")).distinct()
    rows = uploads.select(
        "upload_id", "upload_batch_id",
        clean_order_id("production_order_id").alias("production_order_id"),
        strip_whitespace("bom_update").alias("bom_update"),
        parse_decimal("bom_consumption").alias("bom_consumption"),
        parse_decimal("bom_tolerance").alias("bom_tolerance"),
        "order_list_note", "uploaded_at",
    )
    j = rows.join(known, rows["bom_update"] == known["__known"], "left")
    return j.select(
        "upload_id", "upload_batch_id",
        F.concat(F.lit("STG_"), hash_id(F.col("production_order_id"), F.col("bom_update"))).alias("staging_id"),
        "production_order_id", "bom_update", "bom_consumption", "bom_tolerance",
        "order_list_note", "uploaded_at",
        F.when(F.col("__known").isNotNull(), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("validation_status"),
    )


LINE_UPLOAD_STAGING_SQL = """
SELECT u.upload_id, u.upload_batch_id,
       'STG_' || md5(coalesce(trim(upper(u.oid), ' '), 'MISSING') || '|' || coalesce(trim(upper(u.code), ' '), 'MISSING'))
         AS staging_id,
       u.oid AS production_order_id, u.code AS bom_update,
       CASE WHEN regexp_full_match(u.bom_consumption, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(u.bom_consumption AS DOUBLE) END AS bom_consumption,
       CASE WHEN regexp_full_match(u.bom_tolerance, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(u.bom_tolerance AS DOUBLE) END AS bom_tolerance,
       u.order_list_note, u.uploaded_at,
       CASE WHEN u.code IN (SELECT bom_update FROM materials) THEN 'PASS' ELSE 'FAIL' END AS validation_status
FROM (SELECT *, regexp_replace(production_order_id, '[^a-zA-Z0-9._-]', '', 'g') AS oid,
             regexp_replace(bom_update, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS code
      FROM line_uploads) u
"""


def _keep_one_line(df: DataFrame, keys: list[str]) -> DataFrame:
    """One staged line per key: largest consumption (NULL as 0), then latest upload."""
    return keep_first(df, keys, [
        F.coalesce(F.col("bom_consumption"), F.lit(0.0)).desc(),
        F.col("uploaded_at").desc(),
        F.col("upload_id").desc(),
    ])


def _mode(main_group: Column, strict: bool = False) -> Column:
    return F.when(is_packaging(main_group, strict), F.lit("PRIVATE")).otherwise(F.lit("PUBLIC"))


def batch_versions(staging: DataFrame, materials: DataFrame) -> DataFrame:
    """Line versions written by each batch for each order it touches.

    A batch's applied time is its latest upload. Each (order, batch) pair
    becomes one version of the order's lines: its PASS rows, one per
    material. The version is valid from the batch time until the next batch
    touching the same order (``valid_to`` NULL for the last one).
    """
    rows = staging.filter(F.col("production_order_id").isNotNull())
    batch_time = rows.groupBy("upload_batch_id").agg(F.max("uploaded_at").alias("batch_at"))
    touches = rows.select("production_order_id", "upload_batch_id").distinct().join(
        batch_time, "upload_batch_id"
    )
    w = Window.partitionBy("production_order_id").orderBy("batch_at", "upload_batch_id")
    touches = touches.withColumn("valid_to", F.lead("batch_at").over(w))
    passed = _keep_one_line(
        rows.filter(F.col("validation_status") == "PASS"),
        ["production_order_id", "upload_batch_id", "bom_update"],
    )
    mats = materials.select("bom_update", "main_group")
    v = passed.join(touches, ["production_order_id", "upload_batch_id"]).join(mats, "bom_update", "left")
    return v.select(
        "production_order_id", "bom_update", "bom_consumption", "bom_tolerance",
        _mode(F.col("main_group")).alias("fulfillment_mode"),
        "order_list_note", "upload_batch_id",
        F.col("batch_at").alias("valid_from"), "valid_to", "uploaded_at",
    )


def batch_gate_lines(staging: DataFrame, materials: DataFrame) -> DataFrame:
    """Active lines of every touched order after all batches: its last batch's lines."""
    return batch_versions(staging, materials).filter(F.col("valid_to").isNull()).select(*GATE_COLUMNS)


def touched_orders(staging: DataFrame) -> DataFrame:
    return staging.filter(F.col("production_order_id").isNotNull()).select("production_order_id").distinct()


def apply_batch_gate(order_boms: DataFrame, staging: DataFrame, materials: DataFrame) -> DataFrame:
    """New order_boms state: touched orders' active lines expired at their first
    batch, every batch version appended with its validity interval."""
    versions = batch_versions(staging, materials)
    touched_first = staging.filter(F.col("production_order_id").isNotNull()).groupBy(
        "upload_batch_id"
    ).agg(F.max("uploaded_at").alias("__t")).join(
        staging.select("production_order_id", "upload_batch_id").distinct(), "upload_batch_id"
    ).groupBy("production_order_id").agg(F.min("__t").alias("__expire_at"))
    old = order_boms.join(touched_first, "production_order_id", "left").withColumn(
        "valid_to_ts",
        F.when(F.col("valid_to_ts").isNull() & F.col("__expire_at").isNotNull(), F.col("__expire_at"))
        .otherwise(F.col("valid_to_ts")),
    ).drop("__expire_at")
    new = versions.select(
        F.concat(F.lit("BOL_"), F.md5(F.concat_ws(
            "|", "production_order_id", "bom_update", "upload_batch_id"
        ))).alias("bom_order_list_final_id"),
        "production_order_id", "bom_update",
        F.coalesce(F.col("bom_consumption"), F.lit(0.0)).alias("bom_consumption"),
        "bom_tolerance", "fulfillment_mode", "order_list_note",
        F.col("uploaded_at").alias("updated_at"),
        F.col("valid_from").alias("valid_from_ts"),
        F.col("valid_to").alias("valid_to_ts"),
    )
    return old.unionByName(new, allowMissingColumns=True)


BATCH_GATE_SQL = """
WITH rows AS (SELECT * FROM line_upload_staging WHERE production_order_id IS NOT NULL),
bt AS (SELECT upload_batch_id, max(uploaded_at) AS batch_at FROM rows GROUP BY 1),
last_batch AS (
  SELECT production_order_id, arg_max(t.upload_batch_id, (bt.batch_at, t.upload_batch_id)) AS upload_batch_id
  FROM (SELECT DISTINCT production_order_id, upload_batch_id FROM rows) t
  JOIN bt USING (upload_batch_id) GROUP BY 1),
kept AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.production_order_id, r.upload_batch_id, r.bom_update
             ORDER BY coalesce(r.bom_consumption, 0) DESC, r.uploaded_at DESC, r.upload_id DESC) AS rn
    FROM rows r JOIN last_batch l ON r.production_order_id = l.production_order_id
                                AND r.upload_batch_id = l.upload_batch_id
    WHERE r.validation_status = 'PASS') WHERE rn = 1)
SELECT k.production_order_id, k.bom_update, k.bom_consumption, k.bom_tolerance,
       CASE WHEN lower(trim(m.main_group, ' ')) = 'bao bì' THEN 'PRIVATE' ELSE 'PUBLIC' END AS fulfillment_mode,
       k.order_list_note, k.upload_batch_id
FROM kept k LEFT JOIN materials m ON k.bom_update = m.bom_update
"""


def material_skeletons(staging: DataFrame, materials: DataFrame) -> DataFrame:
    """Placeholder master rows for failed codes the master does not know yet."""
    fails = staging.filter(
        (F.col("validation_status") == "FAIL") & F.col("bom_update").isNotNull()
    ).join(materials.select("bom_update"), "bom_update", "left_anti")
    return fails.groupBy("bom_update").agg(
        F.min("uploaded_at").alias("first_seen_at"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(
        "bom_update", F.lit("AUTO_SKELETON").alias("source"),
        F.lit("PENDING_DEFINITION").alias("bom_status"), "first_seen_at", "n_rows",
    )


MATERIAL_SKELETONS_SQL = """
SELECT bom_update, 'AUTO_SKELETON' AS source, 'PENDING_DEFINITION' AS bom_status,
       min(uploaded_at) AS first_seen_at, count(*) AS n_rows
FROM line_upload_staging
WHERE validation_status = 'FAIL' AND bom_update IS NOT NULL
  AND bom_update NOT IN (SELECT bom_update FROM materials)
GROUP BY bom_update
"""


def order_release_state(staging: DataFrame, gate_lines: DataFrame, order_boms: DataFrame) -> DataFrame:
    """New state of each touched order: partially released while a failed line
    has no active final line."""
    touched = touched_orders(staging)
    untouched_active = order_boms.filter(F.col("valid_to_ts").isNull()).join(
        touched, "production_order_id", "left_anti"
    ).select("production_order_id", "bom_update")
    have = gate_lines.select("production_order_id", "bom_update").unionByName(untouched_active).distinct()
    fails = staging.filter(
        (F.col("validation_status") == "FAIL") & F.col("production_order_id").isNotNull()
    ).join(have, ["production_order_id", "bom_update"], "left_anti")
    n = fails.groupBy("production_order_id").agg(F.count(F.lit(1)).alias("failing_lines"))
    out = touched.join(n, "production_order_id", "left").select(
        "production_order_id", F.coalesce(F.col("failing_lines"), F.lit(0)).cast("bigint").alias("failing_lines")
    )
    return out.withColumn(
        "data_state",
        F.when(F.col("failing_lines") > 0, F.lit("PARTIALLY_RELEASED")).otherwise(F.lit("RELEASED")),
    )


ORDER_RELEASE_STATE_SQL = """
WITH touched AS (SELECT DISTINCT production_order_id FROM line_upload_staging
                 WHERE production_order_id IS NOT NULL),
have AS (SELECT production_order_id, bom_update FROM bom_batch_gate
         UNION
         SELECT production_order_id, bom_update FROM order_boms
         WHERE valid_to_ts IS NULL AND production_order_id NOT IN (SELECT production_order_id FROM touched)),
f AS (SELECT s.production_order_id, count(*) AS n FROM line_upload_staging s
      WHERE s.validation_status = 'FAIL' AND s.production_order_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM have h WHERE h.production_order_id = s.production_order_id
                                              AND h.bom_update = s.bom_update)
      GROUP BY 1)
SELECT t.production_order_id, coalesce(f.n, 0) AS failing_lines,
       CASE WHEN coalesce(f.n, 0) > 0 THEN 'PARTIALLY_RELEASED' ELSE 'RELEASED' END AS data_state
FROM touched t LEFT JOIN f ON t.production_order_id = f.production_order_id
"""


def resurrect_lines(staging: DataFrame, materials: DataFrame, order_boms: DataFrame) -> DataFrame:
    """Failed lines whose material the master now knows and that have no active line.

    ``staging`` is the staging judged against the earlier master; the
    promoted rows are PASS_RETROACTIVE and use the case-exact packaging test.
    """
    active = order_boms.filter(F.col("valid_to_ts").isNull()).select("production_order_id", "bom_update")
    mats = materials.select("bom_update", "main_group")
    cand = staging.filter(
        (F.col("validation_status") == "FAIL") & F.col("production_order_id").isNotNull()
    ).join(mats, "bom_update", "inner").join(active, ["production_order_id", "bom_update"], "left_anti")
    one = _keep_one_line(cand, ["production_order_id", "bom_update"])
    return one.select(
        "production_order_id", "bom_update", "bom_consumption", "bom_tolerance",
        _mode(F.col("main_group"), strict=True).alias("fulfillment_mode"),
        F.lit("PASS_RETROACTIVE").alias("validation_status"),
    )


def repair_order(active: DataFrame) -> list[Column]:
    others = [c for c in active.columns if c not in (
        "production_order_id", "bom_update", "valid_from_ts", "updated_at", "bom_order_list_final_id"
    )]
    return [
        F.col("valid_from_ts").desc(), F.col("updated_at").desc(),
        F.col("bom_order_list_final_id").desc(), *[F.col(c).asc() for c in others],
    ]


def _numbered_active(order_boms: DataFrame) -> DataFrame:
    """Active lines numbered inside (order, material), newest first.

    Numbered by range-partitioned slices, so a group of copies holding a
    large share of all lines is still spread over many tasks.
    """
    active = order_boms.filter(F.col("valid_to_ts").isNull())
    return number_within(active, ["production_order_id", "bom_update"], repair_order(active), name="__rn")


def dedup_repair_plan(order_boms: DataFrame) -> DataFrame:
    """KEEP or EXPIRE for every active line; one line kept per (order, material).

    Rows are told apart by their whole content, not by their id, which is not
    unique: exact copies of the kept row are expired as well.
    """
    return _numbered_active(order_boms).select(
        "bom_order_list_final_id", "production_order_id", "bom_update", "valid_from_ts",
        F.when(F.col("__rn") == 1, F.lit("KEEP")).otherwise(F.lit("EXPIRE")).alias("action"),
    )


BOM_DEDUP_REPAIR_SQL = """
SELECT bom_order_list_final_id, production_order_id, bom_update, valid_from_ts,
       CASE WHEN row_number() OVER (PARTITION BY production_order_id, bom_update
                                    ORDER BY valid_from_ts DESC, updated_at DESC,
                                             bom_order_list_final_id DESC) = 1
            THEN 'KEEP' ELSE 'EXPIRE' END AS action
FROM order_boms WHERE valid_to_ts IS NULL
"""


def apply_dedup_repair(order_boms: DataFrame, at) -> DataFrame:
    """order_boms with every EXPIRE row of the repair plan closed at ``at``."""
    history = order_boms.filter(F.col("valid_to_ts").isNotNull())
    cols = order_boms.columns
    repaired = _numbered_active(order_boms).withColumn(
        "valid_to_ts", F.when(F.col("__rn") > 1, F.lit(at).cast("timestamp"))
    )
    return history.unionByName(repaired.select(*cols))


def release_promoted(staging: DataFrame, materials: DataFrame, order_boms: DataFrame, at: dt.datetime, releases: Releases) -> DataFrame:
    """Promote failed lines that the master knows by now, and release what follows from it; returns the promoted lines.

    Their staging rows become PASS_RETROACTIVE, the lines are appended to the released table ``order_boms`` as active versions,
    and the release state of all uploaded orders is judged again.
    """
    lines = freeze(resurrect_lines(staging, materials, order_boms))
    key = ["production_order_id", "bom_update"]
    marks = lines.select(*key, F.col("validation_status").alias("__promoted"))
    marked = staging.join(marks, key, "left").withColumn("validation_status", F.when(
        F.col("validation_status") == "FAIL", F.coalesce("__promoted", "validation_status")).otherwise(F.col("validation_status"))).select(*staging.columns)
    version = lines.withColumns({
        "bom_order_list_final_id": F.concat(F.lit("BOL_"), F.md5(F.concat_ws("|", *key, F.lit(at.isoformat())))),
        "bom_consumption": F.coalesce("bom_consumption", F.lit(0.0)), "updated_at": F.lit(at), "valid_from_ts": F.lit(at)}).drop("validation_status")
    active = order_boms.where("valid_to_ts IS NULL").select(*key).unionByName(lines.select(*key))
    empty = order_boms.limit(0)
    releases.publish(
        {"line_staging": marked, "order_states": order_release_state(marked, active, order_boms)},
        {("order_boms", f"promoted {at.isoformat()}"): empty.unionByName(version, allowMissingColumns=True)})
    return lines


RECOVERY_COLUMNS = [
    "production_order_id", "bom_update", "bom_order_list_final_id", "bom_consumption", "valid_from_ts", "expired_rows",
]


def lost_lines(order_boms: DataFrame, repaired_at: dt.datetime) -> DataFrame:
    """Order lines that a repair at ``repaired_at`` left without an active row, with the row each should get back.

    That is the newest of the rows which this repair expired. Lines that were inactive before it stay so. All columns
    of the row are kept, and ``expired_rows`` counts what the repair expired of the line.
    """
    line = ["production_order_id", "bom_update"]
    closed = order_boms.where(F.col("valid_to_ts") == F.lit(repaired_at))
    lost = closed.groupBy(*line).agg(F.count("*").alias("expired_rows")).join(
        order_boms.where("valid_to_ts IS NULL").select(*line), line, "left_anti")
    newest = keep_first(closed, line, [F.col(c).desc() for c in ("valid_from_ts", "updated_at", "bom_order_list_final_id", "bom_consumption")])
    return newest.join(lost, line)


def recover_lines(order_boms: DataFrame, repaired_at: dt.datetime, releases: Releases) -> DataFrame:
    """Append an active version of every lost line to the released table ``order_boms``, and return what was appended."""
    part = ("order_boms", f"recovered {repaired_at.isoformat()}")
    lost = freeze(lost_lines(order_boms, repaired_at))
    releases.publish({}, {part: lost.withColumn("valid_to_ts", F.lit(None).cast("timestamp")).select(*order_boms.columns)})
    return lost.select(*RECOVERY_COLUMNS)


UPLOAD_STEPS = (
    ("line_upload_staging", LINE_UPLOAD_STAGING_SQL),
    ("bom_batch_gate", BATCH_GATE_SQL),
)


def staging(t: Tables) -> DataFrame:
    return stage_lines(t.line_uploads, t.materials)


# Complete reference statements of the upload jobs.
LINE_UPLOAD_STAGING_QUERY_SQL = chain(*UPLOAD_STEPS, final="SELECT * FROM line_upload_staging")
BOM_BATCH_GATE_QUERY_SQL = chain(*UPLOAD_STEPS, final="SELECT * FROM bom_batch_gate")
MATERIAL_SKELETONS_QUERY_SQL = chain(*UPLOAD_STEPS, final=MATERIAL_SKELETONS_SQL)
ORDER_RELEASE_STATE_QUERY_SQL = chain(*UPLOAD_STEPS, final=ORDER_RELEASE_STATE_SQL)
BOM_DEDUP_REPAIR_QUERY_SQL = BOM_DEDUP_REPAIR_SQL
