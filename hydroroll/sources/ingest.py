"""Fact tables written from the CSV files in which water-use series come."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hydroroll.sources.io import read_table_csv, read_wide_series
from hydroroll.sources.tables import table_path


def ingest_wide_series(spark: SparkSession, files: Mapping[str, str], folder: str) -> None:
    """Write the table ``watershed_rates`` of ``folder`` from one month-by-unit CSV per dataset.

    ``files`` maps dataset names to paths. A file without year or month is an
    error. Repeated months stay separate lines, in the order of the file.
    """
    series = [read_wide_series(spark, path).withColumn("dataset", F.lit(name)) for name, path in files.items()]
    cells = reduce(DataFrame.unionByName, series).drop("source_file")
    cells.write.parquet(table_path(folder, "watershed_rates"))


def ingest_tables(spark: SparkSession, files: Mapping[str, str], schemas: Mapping[str, Mapping[str, DataType]], folder: str) -> None:
    """Write tables of ``folder`` from headed CSV files; ``files`` maps table names to paths.

    Columns are found by name, whatever their order, case or quotes, and
    typed by the table's schema; a missing one is an error.
    """
    for name, path in files.items():
        read_table_csv(spark, path, schemas[name]).select(*schemas[name]).write.parquet(table_path(folder, name))
