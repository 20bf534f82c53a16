"""Calendar and unit conversions.

Rates are mgd (million US gallons per day); volumes are m3 per month or
million gallons per month. The order of divisions is kept as written so that
floating-point results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cubic metres per thousand US gallons; m3 / 3785.41178 gives million gallons.
GALLONS_PER_M3_MILLION = 3785.41178


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_period(year: Column | str, month: Column | str) -> Column:
    """First day of the calendar month; an invalid month is NULL."""
    year, month = _col(year), _col(month)
    return F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))


def days_in_month(year: Column | str, month: Column | str) -> Column:
    """28 to 31, leap years counted; NULL for an invalid month."""
    return F.dayofmonth(F.last_day(month_period(year, month)))


def volume_to_daily_rate(m3: Column | str, days: Column | str) -> Column:
    """m3 per month to mgd: ``m3 / 3785.41178 / days``, in that order."""
    return _col(m3) / F.lit(GALLONS_PER_M3_MILLION) / _col(days)


def rate_to_volume(rate: Column | str, days: Column | str) -> Column:
    """mgd to million gallons in the month."""
    return _col(rate) * _col(days)


def per_capita_demand(pop: Column | str, per_capita: Column | str) -> Column:
    """Gallons per day of a population at a per-capita rate."""
    return _col(pop) * _col(per_capita)


def to_millions(c: Column | str) -> Column:
    return _col(c) / F.lit(1_000_000.0)


def round_half_even(c: Column | str, places: int = 4) -> Column:
    """Scale, round half to even, unscale, on binary doubles.

    ``0.00015`` gives ``0.0001`` because ``0.00015 * 1e4`` is just below 1.5 in
    binary; this matches NumPy's ``round`` rather than decimal rounding.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
