"""Column functions and cleaning operators on edge cases."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from hydroroll.functions.ids import canonical_huc12, normalize_unit_id, numeric_unit_id, pad_code, strip_quotes
from hydroroll.functions.masks import mask_sentinels, zero_sentinels
from hydroroll.functions.units import days_in_month, round_half_even, volume_to_daily_rate
from hydroroll.operators.clean import coerce_types, normalize_columns, rename_checked, restrict_years, select_measures


def one_col(spark, values, dtype=StringType()):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("v", dtype)]))


def test_round_half_even_on_binary_doubles(spark):
    df = one_col(spark, [0.00015, 0.00305, 0.03125, 2.5e-5, None], DoubleType())
    got = [r[0] for r in df.select(round_half_even("v")).collect()]
    assert got == [0.0001, 0.0031, 0.0312, 0.0, None]


def test_ids_are_padded_never_truncated(spark):
    df = one_col(spark, ["10100000003", '"010100000002"', " 010100000001 ", "1234567890123", None])
    got = [r[0] for r in df.select(normalize_unit_id("v")).collect()]
    assert got == ["010100000003", "010100000002", "010100000001", "1234567890123", None]
    assert [r[0] for r in df.select(pad_code(F.lit("123"), 5)).limit(1).collect()] == ["00123"]


def test_numeric_ids(spark):
    df = one_col(spark, ["10100000003.0", "010100000003", "abc", None, "nan", "1234567890123"])
    got = [r[0] for r in df.select(numeric_unit_id("v")).collect()]
    assert got == ["010100000003", "010100000003", None, None, None, "1234567890123"]


def test_canonical_ids(spark):
    df = one_col(spark, ['"10100000003"', "10100000003.0", "12345678901234", "x1", " 7 "])
    got = [r[0] for r in df.select(canonical_huc12("v")).collect()]
    assert got == ["010100000003", "010100000003", None, None, "000000000007"]


def test_only_exact_codes_are_masked(spark):
    df = one_col(spark, [999.0, 888.0, 999.5, -999.0, float("nan"), None, 3.0], DoubleType())
    got = [r[0] for r in mask_sentinels(df, ["v"]).collect()]
    assert got == [None, None, 999.5, -999.0, None, None, 3.0]
    zeroed = [r[0] for r in zero_sentinels(df, ["v"]).collect()]
    assert zeroed[:4] == [0.0, 0.0, 999.5, -999.0] and math.isnan(zeroed[4]) and zeroed[5] is None


def test_days_and_rates(spark):
    df = spark.createDataFrame([(2000, 2), (2001, 2), (2001, 12), (2001, 13)], "year int, month int")
    assert [r[0] for r in df.select(days_in_month("year", "month")).collect()] == [29, 28, 31, None]
    v = spark.range(1).select(volume_to_daily_rate(F.lit(3785.41178 * 62), F.lit(31))).first()[0]
    assert v == pytest.approx(2.0)


def test_quote_stripping(spark):
    df = one_col(spark, ["O'Hill", '"Twin"'])
    assert [r[0] for r in df.select(strip_quotes("v")).collect()] == ["OHill", "Twin"]


def test_column_names_and_renames(spark):
    df = spark.createDataFrame([(2000, 1, 2.0)], ['"Year"', " MONTH ", "Rate"])
    clean = normalize_columns(df)
    assert clean.columns == ["year", "month", "rate"]
    with pytest.raises(ValueError):
        rename_checked(clean, {"name": "county"})
    assert rename_checked(clean, {"rate": "value"}).columns == ["year", "month", "value"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], ["A", "a "]))


def test_coerce_and_select(spark):
    df = spark.createDataFrame([("2000.0", "1.5", "01001"), ("n/a", "", "x"), ("2001", "nan", None)], ["year", "v", "id"])
    typed = coerce_types(df, {"year": IntegerType(), "v": DoubleType(), "id": StringType()})
    assert [tuple(r) for r in typed.collect()] == [(2000, 1.5, "01001"), (None, None, "x"), (2001, None, None)]
    wide = spark.createDataFrame([(1, 2.0, 3.0, 4.0)], ["k", "wd2000", "wd2001", "cu2000"])
    assert select_measures(wide, ["k"], "wd").columns == ["k", "wd2000", "wd2001"]
    assert select_measures(wide, ["k"], ["cu2000"]).columns == ["k", "cu2000"]
    years = spark.createDataFrame([(1999,), (2000,), (2020,), (2021,)], "year int")
    assert [r[0] for r in restrict_years(years, 2000, 2020).collect()] == [2000, 2020]


def test_shuffle_sizing_grows_with_input(spark, data_root):
    from hydroroll.session import shuffle_count, sized_shuffles

    before = spark.conf.get("spark.sql.shuffle.partitions")
    small = shuffle_count(spark, f"{data_root}/sf0.001", partition_bytes=1024 * 1024)
    large = shuffle_count(spark, f"{data_root}/sf0.1", partition_bytes=1024 * 1024)
    assert small <= large and large > spark.sparkContext.defaultParallelism * 2
    with sized_shuffles(spark, f"{data_root}/sf0.001"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(spark.sparkContext.defaultParallelism * 2)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_long_columns_read_whole_numbers(spark):
    from pyspark.sql.types import LongType

    from hydroroll.operators.clean import coerce_types

    df = spark.createDataFrame([("5.0",), ("9007199254740993",), ("1e3",), ("1.5",), ("n/a",)], "n string")
    assert [r.n for r in coerce_types(df, {"n": LongType()}).collect()] == [5, 9007199254740993, 1000, None, None]
    with pytest.raises(ValueError, match="no column m"):
        coerce_types(df, {"m": LongType()})
