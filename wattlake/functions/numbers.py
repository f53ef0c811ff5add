"""Text-to-number coercion for the certificate measures, which the lake keeps as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with '.' as separator, optionally signed, with optional
# surrounding ASCII spaces. Commas, digit groups, NaN, Infinity, exponents and
# type suffixes such as 1d are not numbers here.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c) -> Column:
    """Double of a decimal text; anything else, junk included, is null."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), F.trim(col).try_cast("double"))


def nan_to_null(c) -> Column:
    """Treat a floating NaN as missing."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def safe_divide(a, b) -> Column:
    """a / b, null when b is 0 or either side is null."""
    return F.try_divide(_col(a), _col(b))
