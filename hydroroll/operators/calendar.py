"""Per-dataset calendars: which months a series file holds, and their days.

An annual mean divides by the days of every line (month row) the dataset
file has for the year, not by the months a given unit reported. A month that
a unit leaves empty therefore counts as zero use, a month absent from the
whole file does not count, and a month repeated on two lines counts twice.

The calendar is built from distinct lines. ``groupBy(line)`` runs with
map-side partial aggregation, so even a table of billions of cells shuffles
only one record per line and partition. The result has one row per
(dataset, year) and is small enough for Spark to broadcast into the joins
that use it (adaptive execution checks its real size at run time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroroll.functions.units import days_in_month


def distinct_lines(cells: DataFrame, group: Sequence[str] = ("dataset",), line: str = "source_row") -> DataFrame:
    """One row per line: ``group`` keys, line id, its year, month and days."""
    keys = [*group, line]
    return (
        cells.groupBy(*keys)
        .agg(F.min("year").alias("year"), F.min("month").alias("month"))
        .withColumn("days", days_in_month("year", "month"))
    )


def line_calendar(cells: DataFrame, group: Sequence[str] = ("dataset",), line: str = "source_row") -> DataFrame:
    """Per (group, year): lines, distinct months, summed days, first line's month.

    Columns: ``*group, year, n_lines, n_months, denom_days, first_month,
    first_days``. The first month is that of the line with the lowest id.
    """
    lines = distinct_lines(cells, group, line)
    return (
        lines.groupBy(*group, "year")
        .agg(
            F.count("*").alias("n_lines"),
            F.countDistinct("month").alias("n_months"),
            F.sum("days").alias("denom_days"),
            F.min_by("month", line).alias("first_month"),
            F.min_by("days", line).alias("first_days"),
        )
    )


def month_calendar(months: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per (group, year): days summed over the distinct (year, month) pairs given."""
    return (
        months.select(*group, "year", "month")
        .distinct()
        .withColumn("days", days_in_month("year", "month"))
        .groupBy(*group, "year")
        .agg(F.sum("days").alias("denom_days"), F.count("*").alias("n_months"))
    )
