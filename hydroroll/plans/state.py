"""Watershed series to states: annual means per unit, apportioned by the
state crosswalk and summed per state.

Plan shape (for every series at once, ``dataset`` being a grouping key):

1. scan the long rate cells (only the six columns used);
2. a per-(dataset, year) calendar from distinct lines, tiny, stored once;
3. one shuffle on (dataset, unit, year) with map-side partial sums;
4. join the per-unit annual rates with the crosswalk (small dimension);
5. one shuffle on (dataset, state, year), densified with zero rows.

No step collects data to the Spark driver, and the annual step reduces every
unit's cells to one row per year before any join, so a busy unit never
skews a join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydroroll.functions.masks import NO_DATA_CODES
from hydroroll.functions.text import csv_field, shortest_text
from hydroroll.functions.units import days_in_month
from hydroroll.operators.aggregate import annual_day_weighted_mean, annual_of_monthly_means, mean_by_period, steady_sum
from hydroroll.operators.calendar import line_calendar, month_calendar
from hydroroll.operators.crosswalk import apportion, dense_grid
from hydroroll.operators.reshape import pivot_years
from hydroroll.plans.cells import REPORT_YEARS, VOLUME_DATASET, rate_cells, volume_rows
from hydroroll.sources.tables import stored


def dataset_calendar(rates: DataFrame) -> DataFrame:
    """Per (dataset, year): lines, months, day denominator, first line's month."""
    cal = line_calendar(rates.select("dataset", "source_row", "year", "month"))
    return cal.select(
        "dataset",
        "year",
        "n_lines",
        "n_months",
        F.col("denom_days").cast("bigint").alias("denom_days"),
        F.col("first_month").cast("int").alias("first_month"),
        F.col("first_days").cast("int").alias("first_days"),
        (F.lit(12) - F.col("n_months")).cast("bigint").alias("missing_months"),
    )


def unit_annual_rates(rates: DataFrame, places: int | None = 4, with_volume: bool = False) -> DataFrame:
    """Day-weighted annual mean of every unit, series and year.

    ``annual_rate = sum(rate x days) / D`` with D the days of every line of
    the series in the year, rounded half-even to ``places`` decimals.
    """
    cells = rate_cells(rates)
    cal = line_calendar(cells)
    annual = annual_day_weighted_mean(cells, cal, "huc12", "rate", places=places)
    cols = ["dataset", "huc12", "year", "annual_rate"]
    if with_volume:
        cols += ["volume", "n_valid"]
    return annual.select(*cols)


def unit_annual_volumes(rates: DataFrame) -> DataFrame:
    """Annual million gallons per unit, series and year, and valid cell count."""
    cells = rate_cells(rates)
    return cells.groupBy("dataset", "huc12", "year").agg(
        F.coalesce(F.sum(F.col("rate") * F.col("days")), F.lit(0.0)).alias("mg"),
        F.count("rate").alias("n_valid"),
    )


def state_annual_from_rates(rates: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(dataset, stusps, year, value) for every rate series.

    ``value = sum over crosswalk rows of frac2 x annual_rate``; every distinct
    crosswalk state gets a row for every year its series has a line, 0.0 when
    nothing reaches it. Units outside the crosswalk are left out.
    """
    cells = rate_cells(rates)
    cal = stored(line_calendar(cells), "line-calendar")
    annual = annual_day_weighted_mean(cells, cal, "huc12", "rate")
    return apportion(annual, crosswalk, "huc12", "stusps", "frac2", "annual_rate", periods=cal).select(
        "dataset", "stusps", "year", "value"
    )


def volume_unit_monthly_rates(volumes: DataFrame, mask_codes_first: bool = False) -> DataFrame:
    """Mean daily rate per unit and month over the facilities reporting it."""
    rows = volume_rows(volumes, mask_codes_first)
    return mean_by_period(rows, "huc12", "rate").select(
        "huc12", "year", "month", F.col("rate").alias("mgd"), "n_rows"
    )


def unit_annual_rates_from_volumes(volumes: DataFrame, corrected: bool = False, total: Callable[[Column], Column] = F.sum) -> tuple[DataFrame, DataFrame]:
    """Annual unit rates of the volume series and its calendar years.

    Rows of a unit and month are averaged; the monthly means are masked for
    the exact codes afterwards (default) or the raw volumes are masked before
    conversion (``corrected``). The calendar is the set of (year, month)
    pairs holding any monthly mean.
    """
    rows = volume_rows(volumes, mask_codes_first=corrected).where(F.col("rate").isNotNull())
    # A (year, month) holds a monthly mean exactly when some row with a
    # readable unit has a rate: a distinct of months, no unit-month shuffle.
    cal = stored(month_calendar(rows), "month-calendar")
    codes = () if corrected else NO_DATA_CODES
    annual = annual_of_monthly_means(rows, cal, "huc12", "rate", mask_codes=codes, total=total)
    return annual.withColumn("dataset", F.lit(VOLUME_DATASET)), cal.withColumn("dataset", F.lit(VOLUME_DATASET))


def state_annual_from_volumes(volumes: DataFrame, crosswalk: DataFrame, corrected: bool = False) -> DataFrame:
    """(dataset='ps_cu', stusps, year, value) from monthly facility volumes."""
    annual, cal = unit_annual_rates_from_volumes(volumes, corrected)
    return apportion(annual, crosswalk, "huc12", "stusps", "frac2", "annual_rate", periods=cal).select(
        "dataset", "stusps", "year", "value"
    )


def state_results(rates: DataFrame, volumes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """All twelve state datasets in one long frame."""
    return state_annual_from_rates(rates, crosswalk).unionByName(state_annual_from_volumes(volumes, crosswalk))


def steady_state_results(rates: DataFrame, volumes: DataFrame | None, crosswalk: DataFrame) -> DataFrame:
    """`state_results` to the last bit: the same doubles on every run, however the rows are dealt out.

    Shares and annual rates are multiplied and added up as the decimals they
    print as (shares to 20 places), and only the sum becomes a double. Without
    ``volumes`` the result has the rate series alone.
    """
    cells = rate_cells(rates)
    periods = stored(line_calendar(cells), "line-calendar")
    annual = annual_day_weighted_mean(cells, periods, "huc12", "rate", total=steady_sum)
    columns = ["dataset", "huc12", "year", "annual_rate"]
    annual, periods = annual.select(*columns), periods.select("dataset", "year")
    if volumes is not None:
        supply, supply_periods = unit_annual_rates_from_volumes(volumes, total=steady_sum)
        annual, periods = annual.union(supply.select(*columns)), periods.union(supply_periods.select("dataset", "year"))
    annual = annual.withColumn("annual_rate", F.col("annual_rate").cast("decimal(13,4)"))
    crosswalk = crosswalk.withColumn("frac2", F.col("frac2").cast("decimal(24,20)"))
    totals = apportion(annual, crosswalk, "huc12", "stusps", "frac2", "annual_rate", periods=periods)
    return totals.select("dataset", "stusps", "year", F.col("value").cast("double").alias("value"))


def report_lines(results: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """(dataset, line, text): the report of each dataset as the lines of a CSV file, the header being line 0.

    A report has a row per state in code point order, and a column for each of
    ``years`` that the dataset has.
    """
    shown = results.where(F.col("year").between(min(years), max(years)))
    header = shown.groupBy("dataset").agg(F.array_sort(F.collect_set("year")).alias("years"))
    header = header.select("dataset", F.lit(0).cast("long").alias("line"), F.concat_ws(",", F.lit("stusps"), F.transform("years", lambda y: F.concat(F.lit("year"), y))).alias("text"))
    rows = shown.groupBy("dataset", "stusps").agg(F.array_sort(F.collect_list(F.struct("year", shortest_text("value").alias("text")))).alias("cells"))
    number = F.row_number().over(Window.partitionBy("dataset").orderBy("stusps")).cast("long")
    return header.union(rows.select("dataset", number, F.concat_ws(",", csv_field("stusps"), "cells.text")))


def state_annual_report(results: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """One row per (dataset, stusps), ``year<Y>`` columns, in key order."""
    wide = pivot_years(results, ["dataset", "stusps"], "value", "year", years)
    return wide.orderBy("dataset", "stusps")


def state_map_layer(results: DataFrame, layer: DataFrame) -> DataFrame:
    """Every layer state for every (dataset, year) of the results, with its
    value, NULL where the state has no result in the dataset.

    ``results`` are read twice, so pass a stored table. The shapes join last,
    once the keys have met.
    """
    grid = dense_grid(layer.select("stusps"), results.select("dataset", "year").distinct())
    values = grid.join(results.select("dataset", "stusps", "year", "value"), ["dataset", "stusps", "year"], "left")
    return values.join(layer.select("stusps", "state_name", "geometry"), "stusps").select(
        "dataset", "stusps", "state_name", "geometry", "year", "value"
    )


def state_monthly_profile(rates: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Monthly mgd per state and series, repeated lines of a month averaged."""
    cells = rate_cells(rates)
    monthly = (
        cells.where(F.col("rate").isNotNull())
        .groupBy("dataset", "huc12", "year", "month")
        .agg(F.avg("rate").alias("m"))
    )
    periods = cells.select("dataset", "year", "month").distinct()
    out = apportion(
        monthly, crosswalk, "huc12", "stusps", "frac2", "m", periods=periods, period_keys=("dataset", "year", "month"), out="mgd"
    )
    return out.select(
        "dataset", "stusps", "year", "month", "mgd", (F.col("mgd") * days_in_month("year", "month")).alias("mg")
    )


#: Rows of a filled series that one task makes, about.
ROWS_PER_TASK = 1_000_000


def filled_monthly_series(rates: DataFrame) -> DataFrame:
    """(dataset, huc12, year, month, mgd, estimated) for every unit and month from the first to the last line of its series.

    A month without a valid rate takes the mean of the same month in the
    nearest earlier and later year that have one, or the one there is, else
    NULL. Estimates rest on reported rates only.

    The cells are dealt out by unit once; all steps after that stay within a
    unit. Each month that a unit reports also makes the rows of the gap behind it.
    """
    months = F.col("year") * 12 + F.col("month") - 1
    spans = rates.groupBy("dataset").agg(F.min(months).alias("from"), F.max(months).alias("to"))
    # A task's memory follows the rows it makes, however much larger these are than the cells it reads.
    n_rows = rates.groupBy("dataset").agg((F.approx_count_distinct("huc12") * (F.max(months) - F.min(months) + 1)).alias("n")).agg(F.sum("n")).first()[0]
    tasks = (n_rows or 0) // ROWS_PER_TASK + 1
    cells = rate_cells(rates).select("dataset", "huc12", months.alias("at"), "rate").repartition(tasks, "dataset", "huc12")
    reported = cells.groupBy("dataset", "huc12", "at").agg(F.avg("rate").alias("rate"))
    in_order = Window.partitionBy("dataset", "huc12").orderBy("at")
    gaps = reported.select("*", F.lag("at").over(in_order).alias("before"), F.lead("at").over(in_order).alias("after"))
    # One row per series, so it is always small enough to send to every task.
    gaps = gaps.join(F.broadcast(spans), "dataset")
    first = F.when(F.col("before").isNull(), F.col("from")).otherwise(F.col("at"))
    rows = gaps.withColumn("row", F.explode(F.sequence(first, F.coalesce(F.col("after") - 1, "to"))))
    rows = rows.select(
        "dataset", "huc12", F.floor(F.col("row") / 12).cast("int").alias("year"), (F.col("row") % 12 + 1).cast("int").alias("month"), F.when(F.col("row") == F.col("at"), F.col("rate")).alias("rate")
    )
    same_month = Window.partitionBy("dataset", "huc12", "month").orderBy("year")
    earlier = F.last("rate", ignorenulls=True).over(same_month.rowsBetween(Window.unboundedPreceding, -1))
    later = F.first("rate", ignorenulls=True).over(same_month.rowsBetween(1, Window.unboundedFollowing))
    estimate = (F.coalesce(earlier, later) + F.coalesce(later, earlier)) / 2
    return rows.select("dataset", "huc12", "year", "month", F.coalesce("rate", estimate).alias("mgd"), F.col("rate").isNull().alias("estimated"))


__all__ = [
    "dataset_calendar",
    "filled_monthly_series",
    "report_lines",
    "state_annual_from_rates",
    "state_annual_from_volumes",
    "state_annual_report",
    "state_map_layer",
    "state_monthly_profile",
    "state_results",
    "steady_state_results",
    "unit_annual_rates",
    "unit_annual_rates_from_volumes",
    "unit_annual_volumes",
    "volume_unit_monthly_rates",
]
