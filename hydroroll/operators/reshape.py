"""Long <-> wide reshaping for reports and exports.

Pipelines stay long from scan to sum; pivots happen only as the last step
before a report is written, always with an explicit list of pivot values so
that Spark plans no extra job to discover them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_units(df: DataFrame, id_cols: Sequence[str], key: str = "huc12", value: str = "rate", cols: Sequence[str] | None = None) -> DataFrame:
    """Turn unit columns into (key, value) rows; missing cells are kept."""
    cols = [c for c in (cols or df.columns) if c not in id_cols]
    return df.unpivot(list(id_cols), cols, key, value)


def pivot_units(df: DataFrame, unit: str, value: str, units: Sequence[str], index: Sequence[str] = ("year", "month")) -> DataFrame:
    """Long series to an index x unit matrix of means (export only)."""
    return df.groupBy(*index).pivot(unit, list(units)).agg(F.avg(value)).orderBy(*index)


def transpose_years(df: DataFrame, index: str, key: str, value: str, years: Sequence[int], prefix: str = "") -> DataFrame:
    """A long (key, index, value) table as one row per key, one column per year."""
    return pivot_years(df, [key], value, prefix, years, year_col=index)


def pivot_years(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    prefix: str,
    years: Sequence[int],
    year_col: str = "year",
) -> DataFrame:
    """One column per year named ``<prefix><Y>``; absent cells stay NULL.

    Cells are unique per (keys, year) in the inputs this is used on; ``max``
    just picks that one value.
    """
    years = [int(y) for y in years]
    wide = df.groupBy(*keys).pivot(year_col, years).agg(F.max(value))
    return wide.select(*keys, *[F.col(str(y)).alias(f"{prefix}{y}") for y in years])


def pivot_years_multi(df: DataFrame, keys: Sequence[str], values: Sequence[tuple[str, str]], years: Sequence[int], year_col: str = "year") -> DataFrame:
    """Pivot several measures at once: all ``<prefix1><Y>``, then ``<prefix2><Y>``.

    ``values`` lists (measure column, column prefix) pairs. One pivot with
    several aggregates replaces one pivot and join per measure.
    """
    years = [int(y) for y in years]
    aggs = [F.max(m).alias(f"_{i}") for i, (m, _) in enumerate(values)]
    wide = df.groupBy(*keys).pivot(year_col, years).agg(*aggs)
    cols = [F.col(f"{y}__{i}").alias(f"{prefix}{y}") for i, (_, prefix) in enumerate(values) for y in years]
    return wide.select(*keys, *cols)


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by ``keys``, NULLs last; the last step before a sink."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])
