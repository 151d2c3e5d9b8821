"""Scalar column expressions used across the planning jobs.

Every helper is a thin composition of built-in Spark SQL functions, so it runs
inside generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pre-composed lower-case letters with diacritics and the base letter each one
# decomposes to (Vietnamese vowels first, then the Latin-1 letters), so that
# names typed with or without accents compare equal.
_ACCENTED = (
    "àáảãạăằắẳẵặâầấẩẫậ"
    "èéẻẽẹêềếểễệ"
    "ìíỉĩị"
    "òóỏõọôồốổỗộơờớởỡợ"
    "ùúủũụưừứửữự"
    "ỳýỷỹỵ"
    "đ"
    "äåçëïñöüÿ"
)
_PLAIN = (
    "aaaaaaaaaaaaaaaaa"
    "eeeeeeeeeee"
    "iiiii"
    "ooooooooooooooooo"
    "uuuuuuuuuuu"
    "yyyyy"
    "d"
    "aaceinouy"
)
assert len(_ACCENTED) == len(_PLAIN)

# Canonical units and the spellings that mean them, compared in lower case without a
# remark in brackets.
UNITS = {
    "kg": ["kg", "kilogram"],
    "g": ["g", "gram"],
    "m": ["m", "metre", "meter"],
    "m2": ["m2", "m²"],
    "l": ["l", "lít", "litre", "liter"],
    "pcs": ["pcs", "pc", "cái", "chiếc", "个"],
    "roll": ["roll", "cuộn", "卷"],
    "sheet": ["sheet", "tờ", "张"],
    "set": ["set", "bộ", "套"],
}

# Customer-service status codes that mean the order is finished or cancelled.
COMPLETED_CODES = ["S", "CL", "S.B", "SHIPPED", "DONE"]
CANCELLED_CODES = ["D", "CANCEL"]

_DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_id(k1, k2) -> Column:
    """Deterministic hex MD5 id of two keys: upper-cased, trimmed, NULL as MISSING."""
    def part(k):
        return F.coalesce(F.trim(F.upper(_col(k))), F.lit("MISSING"))

    return F.md5(F.concat(part(k1), F.lit("|"), part(k2)))


def bq_greatest(*cols) -> Column:
    """GREATEST that returns NULL when any argument is NULL."""
    cs = [_col(c) for c in cols]
    any_null = cs[0].isNull()
    for c in cs[1:]:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.greatest(*cs))


def bq_least(*cols) -> Column:
    """LEAST that returns NULL when any argument is NULL."""
    cs = [_col(c) for c in cols]
    any_null = cs[0].isNull()
    for c in cs[1:]:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.least(*cs))


def ceil_to(x, step) -> Column:
    """Round ``x`` up to a whole multiple of ``step`` (as a double)."""
    return (F.ceil(_col(x) / _col(step)) * _col(step)).cast("double")


def fround(x, digits: int) -> Column:
    """Round a double to ``digits`` decimals, half away from zero, by scaling.

    ``round(x * 10**digits) / 10**digits``, the way SQL engines round
    doubles, so 0.5195 * 100 shows as 52.0 rather than 51.9.
    """
    scale = float(10 ** digits)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)


def first_non_null(*cols) -> Column:
    return F.coalesce(*[_col(c) for c in cols])


def clean_material_code(c) -> Column:
    """Material key used for matching: carriage returns removed, then trimmed."""
    return F.trim(F.regexp_replace(_col(c), "\r", ""))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(_col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def clean_order_id(c) -> Column:
    """Keep only ASCII letters, digits, '-', '.' and '_' of an order id."""
    return F.regexp_replace(_col(c), r"[^a-zA-Z0-9._-]", "")


def parse_decimal(c) -> Column:
    """Text that is a plain decimal literal as a double, anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_LITERAL), c.try_cast("double"))


def is_packaging(c, strict: bool = False) -> Column:
    """True for the packaging material group.

    The lenient test trims and lower-cases; the strict one is the case-exact
    comparison used when failed lines are promoted after a master update.
    """
    c = _col(c)
    if strict:
        return F.coalesce(c == F.lit("Bao Bì"), F.lit(False))
    return F.coalesce(F.lower(F.trim(c)) == F.lit("bao bì"), F.lit(False))


def status_code(c) -> Column:
    """Customer-service status text to COMPLETED / CANCELLED / PROCESSING."""
    u = F.upper(F.trim(_col(c)))
    return (
        F.when(u.isin(COMPLETED_CODES), F.lit("COMPLETED"))
        .when(u.isin(CANCELLED_CODES), F.lit("CANCELLED"))
        .otherwise(F.lit("PROCESSING"))
    )


def owner_key(c) -> Column:
    """Owner name folded for matching: lower case, trimmed, single spaces, no diacritics."""
    s = F.lower(F.trim(_col(c)))
    s = F.regexp_replace(s, " +", " ")
    s = F.regexp_replace(s, "[\u0300-\u036f]", "")
    s = F.translate(s, _ACCENTED, _PLAIN)
    return F.when(s != "", s)


def unit_code(c) -> Column:
    """Free-text unit to a canonical unit. Other units stay as written but for case and spaces; null is blank."""
    plain = F.trim(F.regexp_replace(F.lower(_col(c)), r"\s*\(.*\)\s*$", ""))
    expr = plain
    for unit, spellings in UNITS.items():
        expr = F.when(plain.isin(*spellings), F.lit(unit)).otherwise(expr)
    return F.coalesce(expr, F.lit(""))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    )
