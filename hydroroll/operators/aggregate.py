"""Annual means and zone sums.

All aggregations are plain ``groupBy().agg()`` with built-in functions, so
Spark combines partial results on the map side before shuffling: a hot key
(one service area holding a large share of all rows) is reduced inside each
task and reaches the shuffle as one record per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroroll.functions.units import rate_to_volume, round_half_even


def mean_by_period(df: DataFrame, unit: str, value: str, period: Sequence[str] = ("year", "month"), group: Sequence[str] = ()) -> DataFrame:
    """Average duplicate (unit, period) rows; groups with no value are dropped.

    Adds ``n_rows``, the number of values averaged.
    """
    keys = [*group, unit, *period]
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.avg(value).alias(value), F.count(value).alias("n_rows"))
    )


def steady_sum(c: Column) -> Column:
    """Sum of doubles that is the same in every order of rows.

    Each is taken to twelve decimals, so that the sum itself is exact.
    """
    return F.sum(c.cast("decimal(28,12)")).cast("double")


def annual_volume(
    cells: DataFrame, unit: str, rate: str, group: Sequence[str] = ("dataset",), days: str = "days", total: Callable[[Column], Column] = F.sum
) -> DataFrame:
    """Per (group, unit, year): ``volume`` = sum of rate x days (0.0 when no
    valid cell) and ``n_valid`` = number of non-NULL rates."""
    return cells.groupBy(*group, unit, "year").agg(
        F.coalesce(total(rate_to_volume(rate, days)), F.lit(0.0)).alias("volume"),
        F.count(rate).alias("n_valid"),
    )


def annual_day_weighted_mean(
    cells: DataFrame,
    calendar: DataFrame,
    unit: str,
    rate: str,
    group: Sequence[str] = ("dataset",),
    out: str = "annual_rate",
    places: int | None = 4,
    total: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """``sum(rate x days) / calendar days``, optionally rounded half-even.

    ``calendar`` holds ``*group, year, denom_days``: the days of every line of
    the dataset in the year, so months a unit left empty count as zero.
    """
    volumes = annual_volume(cells, unit, rate, group, total=total)
    cal = calendar.select(*group, "year", "denom_days")
    value = F.col("volume") / F.col("denom_days")
    if places is not None:
        value = round_half_even(value, places)
    return volumes.join(cal, [*group, "year"]).select(*group, unit, "year", value.alias(out), "volume", "n_valid")


def annual_first_month_mean(
    cells: DataFrame,
    calendar: DataFrame,
    unit: str,
    rate: str,
    group: Sequence[str] = ("dataset",),
    out: str = "annual_rate",
) -> DataFrame:
    """``sum(rate x days) / 12 / days of the year's first line``, unrounded.

    This is the irrigation county formula; for a January-first year it
    divides by 372 days instead of 365 or 366.
    """
    volumes = annual_volume(cells, unit, rate, group)
    cal = calendar.select(*group, "year", "first_days")
    value = F.col("volume") / F.lit(12.0) / F.col("first_days")
    return volumes.join(cal, [*group, "year"]).select(*group, unit, "year", value.alias(out), "volume", "n_valid")


def zero_sum(c: Column | str) -> Column:
    """Sum that skips NULLs and gives 0.0 for a group of only NULLs."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0.0))


def sum_by_zone(df: DataFrame, keys: Sequence[str], measures: Sequence[str], drop_null_keys: bool = True) -> DataFrame:
    """Sum measures by zone keys; an all-missing group sums to 0.0."""
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    return src.groupBy(*keys).agg(*[zero_sum(m).alias(m) for m in measures])


def first_by_group(df: DataFrame, keys: Sequence[str], col: str, order: str, out: str | None = None) -> DataFrame:
    """The non-NULL value of ``col`` with the lowest ``order`` per group.

    The order column makes the choice independent of row order and
    partitioning.
    """
    chosen = F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))
    return df.groupBy(*keys).agg(chosen.alias(out or col))


def smallest_by_group(df: DataFrame, keys: Sequence[str], col: str, out: str | None = None) -> DataFrame:
    """The smallest non-NULL value of ``col`` per group (NULL if none)."""
    return df.groupBy(*keys).agg(F.min(col).alias(out or col))


def annual_of_monthly_means(
    rows: DataFrame,
    calendar: DataFrame,
    unit: str,
    rate: str,
    group: Sequence[str] = (),
    mask_codes: tuple[float, ...] = (),
    out: str = "annual_rate",
    places: int | None = 4,
    total: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Day-weighted annual mean of monthly means, in one aggregation.

    For each (unit, year): m(month) = mean of the rows' rates in that month
    (months without a rate are absent), optionally set missing when it equals
    one of ``mask_codes``; ``sum(m x days) / calendar days``, rounded.

    The twelve monthly means are kept as twelve (sum, count) pairs of a
    single ``groupBy(unit, year)``, so the rows are combined map-side and
    shuffled once, instead of once per month level and again per year.
    """
    m = F.col("month")
    aggs = []
    for k in range(1, 13):
        in_k = F.when(m == k, F.col(rate))
        aggs += [total(in_k).alias(f"_s{k}"), F.count(in_k).alias(f"_n{k}")]
    per = rows.groupBy(*group, unit, "year").agg(*aggs, F.count(rate).alias("_n")).where(F.col("_n") > 0)
    terms = []
    for k in range(1, 13):
        mean = F.when(F.col(f"_n{k}") > 0, F.col(f"_s{k}") / F.col(f"_n{k}"))
        if mask_codes:
            mean = F.when(~mean.isin(*mask_codes), mean)
        days = F.dayofmonth(F.last_day(F.make_date(F.col("year"), F.lit(k), F.lit(1))))
        terms.append(mean * days)
    present = F.filter(F.array(*terms), lambda x: x.isNotNull())
    volume = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    value = volume / F.col("denom_days")
    if places is not None:
        value = round_half_even(value, places)
    cal = calendar.select(*group, "year", "denom_days")
    return per.join(cal, [*group, "year"]).select(*group, unit, "year", value.alias(out))
