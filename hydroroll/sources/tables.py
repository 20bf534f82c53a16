"""Named tables of a data folder.

A folder holds one Parquet dataset per table (``<name>.parquet``). Column
pruning and filters on these scans reach the Parquet reader, so a job reads
only the columns and row groups it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hydroroll.session import new_work_path
from hydroroll.sources.io import read_layer

WATER_TABLES = (
    "watershed_rates",
    "supply_volumes",
    "plant_years",
    "system_years",
    "state_crosswalk",
    "irrigation_crosswalk",
    "wsa_county_crosswalk",
    "state_layer",
    "county_layer",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder once and read from there.

    Plans that use a small result in several places then compute it once,
    and an executor lost later costs no more than a read.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, folder).watershed_rates``. Boundary layers may have their field names in any case."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name.endswith("_layer"):
            return read_layer(self.spark, table_path(self.folder, name))
        return read_table(self.spark, self.folder, name)
