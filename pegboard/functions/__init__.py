"""Column helpers shared by every job.

All helpers return ``pyspark.sql.Column`` expressions built from Spark's own
functions, so they stay inside whole-stage code generation and never leave the
JVM.
"""

from pegboard.functions.columns import (
    bq_greatest,
    bq_least,
    ceil_to,
    clean_material_code,
    clean_order_id,
    first_non_null,
    fround,
    hash_id,
    is_packaging,
    owner_key,
    parse_decimal,
    status_code,
    strip_whitespace,
    unit_code,
    utc_date,
)

__all__ = [
    "bq_greatest",
    "bq_least",
    "ceil_to",
    "clean_material_code",
    "clean_order_id",
    "first_non_null",
    "fround",
    "hash_id",
    "is_packaging",
    "owner_key",
    "parse_decimal",
    "status_code",
    "strip_whitespace",
    "unit_code",
    "utc_date",
]
