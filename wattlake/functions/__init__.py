"""Scalar Column expressions: native Spark functions, no Python UDFs."""
from wattlake.functions.energy import (
    change_direction,
    consumption_gap,
    energy_class,
    estimated_kwh,
    gap_percent,
    metered_intensity,
    metered_kwh,
    renovation_delta,
    tariff_cost,
)
from wattlake.functions.numbers import coerce_numeric, nan_to_null, safe_divide
from wattlake.functions.text import (
    address_key,
    compose_address,
    normalize_text,
    published_key_to_column,
)
from pyspark.sql import Column
from pyspark.sql import functions as F


def category_text(c) -> Column:
    """Value as category text; a missing value is the category 'nan'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("nan"))


__all__ = [
    "address_key", "category_text", "change_direction", "coerce_numeric",
    "compose_address", "consumption_gap", "energy_class", "estimated_kwh",
    "gap_percent", "metered_intensity", "metered_kwh", "nan_to_null", "normalize_text",
    "published_key_to_column", "renovation_delta", "safe_divide", "tariff_cost",
]
