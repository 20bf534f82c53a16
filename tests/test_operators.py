"""Generic operators on small frames."""

import pytest

from hydroroll.operators.aggregate import first_by_group, mean_by_period, sum_by_zone
from hydroroll.operators.crosswalk import apportion_by_year, apportion_inner, attach_geometry, match_zones, natural_join
from hydroroll.operators.reshape import pivot_units, pivot_years_multi, sort_report, transpose_years


def test_apportion_by_year_uses_each_years_weight(spark):
    facts = spark.createDataFrame([("d", "u1", 2000, 10.0), ("d", "u1", 2001, 10.0), ("d", "u2", 2000, 4.0)], "dataset string, huc12 string, year int, a double")
    xw = spark.createDataFrame([("u1", "c1", 2000, 0.5), ("u1", "c1", 2001, 1.0), ("u2", "c1", 2000, None)], "huc12 string, county_geoid string, year int, w double")
    out = {(r.county_geoid, r.year): r.value for r in apportion_by_year(facts, xw, "huc12", ["county_geoid"], "w", "a").collect()}
    assert out == {("c1", 2000): 5.0, ("c1", 2001): 10.0}


def test_apportion_inner_copies_or_weights(spark):
    facts = spark.createDataFrame([("W1", 2010, 8.0)], "wsa_agidf string, year int, v double")
    xw = spark.createDataFrame([("W1", "A", 0.25), ("W1", "B", 0.75)], "id string, county string, fraction double")
    copied = sorted((r.county, r.value) for r in apportion_inner(facts, xw, "wsa_agidf", "id", ["county"], "v").collect())
    weighted = sorted((r.county, r.value) for r in apportion_inner(facts, xw, "wsa_agidf", "id", ["county"], "v", weight="fraction").collect())
    assert copied == [("A", 8.0), ("B", 8.0)] and weighted == [("A", 2.0), ("B", 6.0)]


def test_match_zones_repeats_for_namesakes(spark):
    facts = spark.createDataFrame([("Twin", 1.0), ("Nowhere", 2.0)], "county string, v double")
    zones = spark.createDataFrame([("Twin", "AA"), ("Twin", "BB")], "county string, stusps string")
    assert sorted(r.stusps for r in match_zones(facts, zones, "county").collect()) == ["AA", "BB"]


def test_natural_join_matches_nulls_and_keeps_one_copy(spark):
    left = spark.createDataFrame([("a", None, 1), ("b", "x", 2)], "k string, s string, v int")
    right = spark.createDataFrame([("a", None, 10), ("b", "y", 20)], "k string, s string, w int")
    out = natural_join(left, right)
    assert out.columns == ["k", "s", "v", "w"]
    assert [tuple(r) for r in out.collect()] == [("a", None, 1, 10)]
    with pytest.raises(ValueError):
        natural_join(left.select("v"), right.select("w"))


def test_attach_geometry_keeps_every_shape(spark):
    layer = spark.createDataFrame([("AA", b"\x01"), ("EE", b"\x02")], "stusps string, geometry binary")
    report = spark.createDataFrame([("AA", 1.0), ("ZZ", 2.0)], "stusps string, year2000 double")
    out = {r.stusps: r.year2000 for r in attach_geometry(layer, report, "stusps").collect()}
    assert out == {"AA": 1.0, "EE": None}


def test_zone_sums_and_first_values(spark):
    df = spark.createDataFrame(
        [("c", 2000, None, 2, "BB"), ("c", 2000, None, 1, None), ("d", 2000, 3.0, 5, "AA"), (None, 2000, 1.0, 1, "AA")],
        "county string, year int, v double, month int, state string",
    )
    sums = {(r.county, r.year): r.v for r in sum_by_zone(df, ["county", "year"], ["v"]).collect()}
    assert sums == {("c", 2000): 0.0, ("d", 2000): 3.0}
    first = {r.county: r.state for r in first_by_group(df.where("county is not null"), ["county"], "state", "month").collect()}
    assert first == {"c": "BB", "d": "AA"}


def test_mean_by_period_drops_empty_groups(spark):
    df = spark.createDataFrame([("u", 2001, 1, 2.0), ("u", 2001, 1, 4.0), ("u", 2001, 2, None)], "huc12 string, year int, month int, r double")
    out = [(r.month, r.r, r.n_rows) for r in mean_by_period(df, "huc12", "r").collect()]
    assert out == [(1, 3.0, 2)]


def test_pivots_and_order(spark):
    long = spark.createDataFrame([("u1", 2000, 1, 1.0), ("u2", 2000, 1, 2.0), ("u1", 2000, 2, 3.0)], "huc12 string, year int, month int, rate double")
    m = pivot_units(long, "huc12", "rate", ["u1", "u2"])
    assert m.columns == ["year", "month", "u1", "u2"]
    assert [tuple(r) for r in m.collect()] == [(2000, 1, 1.0, 2.0), (2000, 2, 3.0, None)]
    t = transpose_years(long.where("month = 1"), "year", "huc12", "rate", [2000, 2001], prefix="y")
    assert sorted(tuple(r) for r in t.collect()) == [("u1", 1.0, None), ("u2", 2.0, None)]
    two = spark.createDataFrame([("a", 2010, 1.0, 2.0)], "county string, year int, cumgd double, wdmgd double")
    wide = pivot_years_multi(two, ["county"], [("cumgd", "cumgd"), ("wdmgd", "wdmgd")], [2010, 2011])
    assert wide.columns == ["county", "cumgd2010", "cumgd2011", "wdmgd2010", "wdmgd2011"]
    rows = spark.createDataFrame([("b",), (None,), ("a",)], "k string")
    assert [r.k for r in sort_report(rows, ["k"]).collect()] == ["a", "b", None]
