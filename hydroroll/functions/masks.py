"""No-data codes and missing values.

Source files mark missing measures with the exact codes 999 and 888; values
close to them (999.5, -999) are real data. NaN and NULL are missing as well,
and a Spark sum would let a NaN poison the total, so measures are masked to
NULL before any arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The exact no-data codes used by the source files.
NO_DATA_CODES = (999.0, 888.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_no_data_code(c: Column | str, codes: Iterable[float] = NO_DATA_CODES) -> Column:
    c = _col(c)
    return F.coalesce(c.isin(*codes), F.lit(False))


def is_missing_measure(c: Column | str, codes: Iterable[float] = NO_DATA_CODES) -> Column:
    """True for NULL, NaN or an exact no-data code."""
    c = _col(c)
    return c.isNull() | F.isnan(c) | c.isin(*codes)


def valid_measure(c: Column | str, codes: Iterable[float] = NO_DATA_CODES) -> Column:
    """The value itself, or NULL when it is missing by :func:`is_missing_measure`."""
    c = _col(c)
    return F.when(~is_missing_measure(c, codes), c)


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def mask_sentinels(df: DataFrame, cols: Iterable[str], codes: Iterable[float] = NO_DATA_CODES) -> DataFrame:
    """Replace NULL-or-NaN-or-code cells of ``cols`` by NULL, keeping column order."""
    codes = tuple(codes)
    return df.withColumns({c: valid_measure(c, codes) for c in cols})


def zero_sentinels(df: DataFrame, cols: Iterable[str], codes: Iterable[float] = NO_DATA_CODES) -> DataFrame:
    """Turn exact no-data codes into 0.0 (crosswalk weights); NULL stays NULL."""
    codes = tuple(codes)
    return df.withColumns({c: F.when(is_no_data_code(c, codes), F.lit(0.0)).otherwise(F.col(c)) for c in cols})
