"""The external purchase sheet, read as it comes, with arrival dates from the shipping plan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegboard.functions import strip_whitespace
from pegboard.plans.documents import document_key
from pegboard.plans.order_uploads import typed_date
from pegboard.sources.sheets import first_readable, header_pairs

# A sheet without these can't be read.
KEY_COLUMNS = ("document_ref", "bom_update", "order_qty")
FEED_COLUMNS = ["intake_id", "session_id", "document_key", "document_ref", "supplier_name", "bom_update", "order_qty", "requested_date", "eta"]


def read_external_feed(sources: Sequence[tuple[DataFrame, Mapping[str, str]]], plan: DataFrame,
                       reference_row: int = 0, date_row: int = 1) -> DataFrame:
    """Order lines of the first readable sheet of text, each with its expected arrival.

    Rows without document, material or a quantity above 0 are no order lines, and neither are those whose document has no
    letter or starts with '#'. The shipping ``plan`` is a wide sheet of cells that names a document in ``reference_row`` and its
    arrival in ``date_row`` of the same column. Documents that it doesn't date arrive when requested.
    """
    sheet = first_readable(sources, KEY_COLUMNS)
    rows = sheet.withColumns({c: strip_whitespace(F.col(c).cast("string")) for c in sheet.columns})
    quantity = F.col("order_qty").try_cast("double")
    lines = (
        rows.withColumns({"order_qty": quantity, "document_key": document_key("document_ref"), "requested_date": typed_date("requested_date")})
        .where("bom_update <> '' AND order_qty > 0 AND NOT isnan(order_qty) AND document_key IS NOT NULL")
    )
    arrivals = header_pairs(plan, reference_row, date_row, F.upper(strip_whitespace("cell")), typed_date("cell"))
    return (
        lines.withColumn("key", F.upper("document_ref")).join(arrivals, "key", "left")
        .withColumn("eta", F.coalesce("value", "requested_date")).select(*FEED_COLUMNS)
    )
