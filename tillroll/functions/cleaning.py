"""Cleaning and validation of raw text fields typed at the tills.

Raw lines carry padding (spaces and tabs), several date spellings, impossible
dates and junk product codes.  These helpers are built-in Spark expressions,
so validation stays on the JVM and inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every raw field: space and tab.
BLANKS = " \t"

# Accepted spelling of a purchase day: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Accepted product code: 1 to 18 ASCII digits (always fits a BIGINT).
PRODUCT_CODE_PATTERN = r"^[0-9]{1,18}\z"


def strip_blanks(col: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(BLANKS))


def parse_iso_date(col: Column) -> Column:
    """The date named by ``yyyy-MM-dd`` text, or null if it is not a real calendar date."""
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def is_iso_date(col: Column) -> Column:
    """True when ``col`` is exactly ``yyyy-MM-dd`` and names a real date (2022-02-30 does not)."""
    return F.coalesce(parse_iso_date(col).isNotNull(), F.lit(False))


def is_product_code(col: Column) -> Column:
    """True when ``col`` is 1 to 18 ASCII digits."""
    return F.coalesce(col.rlike(PRODUCT_CODE_PATTERN), F.lit(False))
