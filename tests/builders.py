"""Small input tables built inside the tests, with the production schemas."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATES = StructType(
    [
        StructField("dataset", StringType()),
        StructField("source_row", LongType()),
        StructField("huc12", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("rate", DoubleType()),
        StructField("loaded_at", TimestampType()),
    ]
)
VOLUMES = StructType(
    [
        StructField("record_id", LongType()),
        StructField("facility_id", StringType()),
        StructField("wsa_agidf", StringType()),
        StructField("huc12", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("ps_cu_m3_mtot", DoubleType()),
        StructField("loaded_at", TimestampType()),
    ]
)
PLANTS = StructType(
    [
        StructField("plant_id", StringType()),
        StructField("plant_name", StringType()),
        StructField("year", IntegerType()),
        StructField("county", StringType()),
        StructField("state", StringType()),
        StructField("cu_mgd", DoubleType()),
        StructField("wd_mgd", DoubleType()),
    ]
)
SYSTEMS = StructType(
    [
        StructField("sys_id", StringType()),
        StructField("year", IntegerType()),
        StructField("pop", DoubleType()),
        StructField("est_per_capita", DoubleType()),
        StructField("loaded_at", TimestampType()),
    ]
)
STATE_XW = StructType([StructField("huc12", StringType()), StructField("stusps", StringType()), StructField("frac2", DoubleType())])
WSA_XW = StructType(
    [
        StructField("wsa_agidf", StringType()),
        StructField("name", StringType()),
        StructField("state_name", StringType()),
        StructField("county_geoid", StringType()),
        StructField("fraction", DoubleType()),
    ]
)
STATE_LAYER = StructType(
    [StructField("stusps", StringType()), StructField("statefp", StringType()), StructField("state_name", StringType()), StructField("geometry", BinaryType())]
)
COUNTY_LAYER = StructType(
    [
        StructField("county_geoid", StringType()),
        StructField("name", StringType()),
        StructField("stusps", StringType()),
        StructField("statefp", StringType()),
        StructField("aland_km2", DoubleType()),
        StructField("geometry", BinaryType()),
    ]
)
T0 = dt.datetime(2021, 1, 1)

# Unit ids of the worked example: A padded, B quoted, C without its leading
# zero, D all no-data, E outside the crosswalk.
A, B, C, D, E = "010100000001", '"010100000002"', "10100000003", "010100000004", "010100000005"


def days(year: int, month: int) -> int:
    return calendar.monthrange(year, month)[1]


def example_rates(spark: SparkSession, dataset: str = "ir_wd_tot", years=(2000, 2001)) -> DataFrame:
    rows = []
    line = 0
    for y in years:
        for m in range(1, 13):
            line += 1
            rows += [
                (dataset, line, A, y, m, 10.0, T0),
                (dataset, line, B, y, m, float(m), T0),
                (dataset, line, C, y, m, 999.0 if m == 2 else 6.0, T0),
                (dataset, line, D, y, m, 888.0, T0),
                (dataset, line, E, y, m, 5.0, T0),
            ]
    return spark.createDataFrame(rows, RATES)


def example_state_crosswalk(spark: SparkSession) -> DataFrame:
    rows = [
        ("010100000001", "AA", 1.0),
        ("010100000002", "AA", 0.25),
        ("010100000002", "BB", 0.75),
        ("010100000003", "BB", 1.0),
        ("010100000004", "CC", 1.0),
        ("010100000009", "DD", 1.0),
    ]
    return spark.createDataFrame(rows, STATE_XW)


def example_state_layer(spark: SparkSession) -> DataFrame:
    rows = [(s, f"{i:02d}", f"State {s}", bytes([i, 1, 2])) for i, s in enumerate(["AA", "BB", "CC", "DD", "EE"], 1)]
    return spark.createDataFrame(rows, STATE_LAYER)


def example_county_layer(spark: SparkSession) -> DataFrame:
    rows = [
        ("01001", "Alpha", "AA", "01", 10.0, b"\x01"),
        ("01003", "Twin", "AA", "01", 20.0, b"\x02"),
        ("02001", "Twin", "BB", "02", 30.0, b"\x03"),
    ]
    return spark.createDataFrame(rows, COUNTY_LAYER)


def example_wsa_crosswalk(spark: SparkSession) -> DataFrame:
    rows = [("W1", "Alpha", "AA", "01001", 0.75), ("W1", "Twin", "AA", "01003", 0.25), ("W2", "Twin", "BB", "02001", 1.0)]
    return spark.createDataFrame(rows, WSA_XW)
