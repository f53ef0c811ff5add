"""Energy measures, classes and renovation arithmetic as Column expressions.

Metered electricity is compared with the certificate's primary energy of any
fuel, so the gap mixes energies for dwellings not heated by electricity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.numbers import nan_to_null, safe_divide
from wattlake.schemas import ENERGY_CLASS_BANDS, UNKNOWN_CLASS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def energy_class(intensity, bands=ENERGY_CLASS_BANDS) -> Column:
    """Class of a kWh/m2 value over closed bands; outside every band is Inconnu.

    ``bands`` is a sequence of (label, low, high) with high None for an open end.
    NaN is never in a band.
    """
    x = nan_to_null(_col(intensity))
    expr = None
    for label, low, high in bands:
        cond = x >= F.lit(low) if high is None else x.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_CLASS))


def metered_kwh(per_site_mwh) -> Column:
    """Metered yearly kWh of one site: mean MWh per site times 1000 (NaN is null)."""
    return nan_to_null(_col(per_site_mwh)) * F.lit(1000.0)


def estimated_kwh(intensity, area) -> Column:
    """Certificate estimate: primary kWh/m2 times living area."""
    return _col(intensity) * _col(area)


def metered_intensity(kwh, area) -> Column:
    """Metered kWh per m2; null for a zero or missing area."""
    return safe_divide(kwh, area)


def consumption_gap(metered, estimated) -> Column:
    """Metered minus estimated kWh."""
    return _col(metered) - _col(estimated)


def gap_percent(gap, estimated) -> Column:
    """The gap as a percentage of the estimate; null when the estimate is 0."""
    return safe_divide(_col(gap) * F.lit(100.0), estimated)


def renovation_delta(before, after, area) -> Column:
    """kWh change of moving from ``before`` to ``after`` kWh/m2 over the area."""
    return (_col(after) - _col(before)) * _col(area)


def tariff_cost(delta, price) -> Column:
    """Euro effect of a kWh change at a price; negative is a saving."""
    return _col(delta) * _col(price)


def change_direction(before, after) -> Column:
    """'reduction' when before > after, otherwise 'increase' (ties and nulls too)."""
    return F.when(_col(before) > _col(after), F.lit("reduction")).otherwise(F.lit("increase"))
