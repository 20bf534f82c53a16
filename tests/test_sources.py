"""Readers and writers: round trips through files in a fresh folder."""

import glob
import os

import pytest

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from hydroroll.operators.reshape import sort_report
from hydroroll.sources.io import read_layer, read_table_csv, read_wide_series, write_layer, write_report_csv, write_wide_series_csv
from tests.builders import example_county_layer, example_rates


def test_csv_with_quoted_commas_and_odd_cells(spark, scratch):
    path = os.path.join(scratch, "plants.csv")
    # Made-up rows for the test: a quoted field with commas, an apostrophe,
    # and cells that are empty or not numbers.
    with open(path, "w") as f:
        f.write('"Plant", County ,CU_MGD\n')
        f.write('"Unit 1, North, East",O\'Hill,1.5\n')
        f.write("Unit 2,Alpha,\n")
        f.write("Unit 3,Beta,n/a\n")
        f.write("Unit 4,Gamma,nan\n")
    df = read_table_csv(spark, path, {"plant": StringType(), "county": StringType(), "cu_mgd": DoubleType()})
    assert df.columns == ["plant", "county", "cu_mgd"]
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("Unit 1, North, East", "O'Hill", 1.5), ("Unit 2", "Alpha", None), ("Unit 3", "Beta", None), ("Unit 4", "Gamma", None)]


def test_wide_series_round_trip(spark, scratch):
    rates = example_rates(spark)
    write_wide_series_csv(rates, os.path.join(scratch, "wide"), line="source_row")
    back = read_wide_series(spark, os.path.join(scratch, "wide"))
    expected = rates.select(F.translate("huc12", '"', "").alias("huc12"), "year", "month", "rate")
    got = back.select("huc12", "year", "month", "rate")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    lines = back.select("source_row").distinct().count()
    assert lines == 24


def test_wide_series_keeps_empty_cells(spark, scratch):
    path = os.path.join(scratch, "w.csv")
    with open(path, "w") as f:
        f.write('year,month,"010100000001",10100000002\n2000,1,1.5,\n2000,2,,2.5\n')
    rows = sorted(tuple(r) for r in read_wide_series(spark, path).select("huc12", "year", "month", "rate").collect())
    assert rows == [("010100000001", 2000, 1, 1.5), ("010100000001", 2000, 2, None), ("10100000002", 2000, 1, None), ("10100000002", 2000, 2, 2.5)]


def test_report_csv_keeps_order_and_writes_missing_empty(spark, scratch):
    df = spark.createDataFrame([("b", 2.0), ("a", None), ("c", 1.0)], "county string, v double")
    out = os.path.join(scratch, "report")
    write_report_csv(sort_report(df, ["county"]), out)
    text = open(glob.glob(os.path.join(out, "*.csv"))[0]).read().splitlines()
    assert text == ["county,v", "a,", "b,2.0", "c,1.0"]
    with pytest.raises(Exception):
        write_report_csv(sort_report(df, ["county"]), out)
    write_report_csv(sort_report(df.where("county = 'c'"), ["county"]), out, mode="overwrite")
    assert open(glob.glob(os.path.join(out, "*.csv"))[0]).read().splitlines() == ["county,v", "c,1.0"]


def test_layer_round_trip(spark, scratch):
    layer = example_county_layer(spark)
    write_layer(layer, os.path.join(scratch, "layer"))
    back = read_layer(spark, os.path.join(scratch, "layer"), {"name": "county"})
    assert "county" in back.columns
    assert sorted(bytes(r.geometry) for r in back.collect()) == sorted(bytes(r.geometry) for r in layer.collect())


def test_wide_series_beyond_csv_column_cap(spark, scratch):
    # 30,000 unit columns: more than Spark's CSV reader accepts by default.
    n = 30_000
    ids = [f"{10100000000 + i:012d}" for i in range(n)]
    path = os.path.join(scratch, "wide.csv")
    with open(path, "w") as f:
        f.write("year,month," + ",".join(ids) + "\n")
        for m in range(1, 4):
            f.write(f"2001,{m}," + ",".join(str(m) for _ in range(n)) + "\n")
    cells = read_wide_series(spark, path)
    agg = cells.groupBy("month").agg(F.count("*").alias("n"), F.sum("rate").alias("s"), F.countDistinct("huc12").alias("u")).orderBy("month").collect()
    assert [(r.month, r.n, r.s, r.u) for r in agg] == [(m, n, float(m * n), n) for m in range(1, 4)]


def test_layer_writer_refuses_existing_output(spark, scratch):
    layer = example_county_layer(spark)
    path = os.path.join(scratch, "layer")
    write_layer(layer, path)
    with pytest.raises(Exception):
        write_layer(layer, path)
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize(
    "header, line",
    [("month,year,010100000001", "2,2000,1.5"), (",year,month,010100000001", "0,2000,2,1.5"), ('010100000001,"Month",Year', "1.5,2,2000")],
)
def test_wide_series_finds_its_calendar_columns_anywhere(spark, scratch, header, line):
    path = os.path.join(scratch, "w.csv")
    with open(path, "w") as f:
        f.write(f"{header}\n{line}\n")
    assert [tuple(r) for r in read_wide_series(spark, path).select("huc12", "year", "month", "rate").collect()] == [("010100000001", 2000, 2, 1.5)]


def test_wide_series_without_header_is_an_error(spark, scratch):
    path = os.path.join(scratch, "w.csv")
    with open(path, "w") as f:
        f.write("2000,2,1.5\n")
    with pytest.raises(Exception, match="no header with year, month"):
        read_wide_series(spark, path).collect()


def test_repeated_months_take_a_line_each(spark, scratch):
    rows = [("a", 2000, 1, 1.0), ("a", 2000, 1, 2.0), ("c", 2000, 1, 3.0), ("b", 2000, 2, None)]
    write_wide_series_csv(spark.createDataFrame(rows, "huc12 string, year int, month int, rate double"), os.path.join(scratch, "wide"))
    text = open(glob.glob(os.path.join(scratch, "wide", "*.txt"))[0]).read().splitlines()
    assert sorted(text) == ["2000,1,1.0,,3.0", "2000,1,2.0,,", "2000,2,,,", "year,month,a,b,c"] and text[0].startswith("year")
