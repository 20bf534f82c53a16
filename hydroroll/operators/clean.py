"""Column naming, selection and typing of freshly read tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructType


def clean_name(name: str) -> str:
    """Trim, drop quotes and lower-case one header name."""
    return name.strip().replace('"', "").replace("'", "").strip().lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim, unquote and lower-case all column names; reject collisions."""
    names = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def rename_checked(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising ``ValueError`` when a source column is absent."""
    missing = [old for old in mapping if old not in df.columns]
    if missing:
        raise ValueError(f"field(s) {missing} not found; available: {df.columns}")
    return df.withColumnsRenamed(dict(mapping))


def select_measures(df: DataFrame, keys: Iterable[str], names_or_prefix: str | Iterable[str]) -> DataFrame:
    """Keep ``keys`` plus the measures named in a list or starting with a prefix."""
    keys = list(keys)
    if isinstance(names_or_prefix, str):
        pattern = re.compile("^" + re.escape(names_or_prefix))
        measures = [c for c in df.columns if pattern.match(c) and c not in keys]
    else:
        measures = [c for c in names_or_prefix if c not in keys]
    return df.select(*keys, *measures)


def restrict_years(df: DataFrame, first: int | None = None, last: int | None = None, year_col: str = "year") -> DataFrame:
    """Keep rows whose year lies in ``[first, last]``; a bound of None is open.

    Written as a plain predicate so that it reaches the Parquet scan.
    """
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col(year_col) >= F.lit(first))
    if last is not None:
        cond = cond & (F.col(year_col) <= F.lit(last))
    return df.where(cond)


def coerce_types(df: DataFrame, schema: StructType | Mapping[str, DataType]) -> DataFrame:
    """Cast text cells to the declared types; unreadable cells become NULL.

    Integers may be written as ``2000.0``. A column of ``schema`` that ``df``
    lacks is an error. Doubles that
    read as NaN become NULL, so that sums skip them.
    """
    fields = {f.name: f.dataType for f in schema.fields} if isinstance(schema, StructType) else dict(schema)
    out = {}
    for name, dtype in fields.items():
        if name not in df.columns:
            raise ValueError(f"no column {name} among {', '.join(df.columns)}")
        raw = F.trim(F.col(name).cast("string"))
        if isinstance(dtype, (IntegerType, LongType)):
            # Decimals hold every long exactly; doubles read exponents.
            number = F.coalesce(raw.try_cast("decimal(38,9)"), raw.try_cast("double").try_cast("decimal(38,9)"))
            out[name] = F.when(number == F.floor(number), number.try_cast(dtype))
        elif isinstance(dtype, DoubleType):
            as_double = raw.try_cast("double")
            out[name] = F.when(~F.isnan(as_double), as_double)
        elif isinstance(dtype, StringType):
            out[name] = F.col(name).cast("string")
        else:
            out[name] = raw.try_cast(dtype)
    return df.withColumns(out)
