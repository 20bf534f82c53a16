"""Worked examples of every conversion, in the default and corrected modes."""

import pytest
from pyspark.sql import functions as F

from hydroroll.functions.units import GALLONS_PER_M3_MILLION as K
from hydroroll.plans import county, state
from tests.builders import (
    PLANTS,
    SYSTEMS,
    T0,
    VOLUMES,
    days,
    example_county_layer,
    example_rates,
    example_state_crosswalk,
    example_state_layer,
    example_wsa_crosswalk,
)


def as_dict(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_wide_rates_to_states(spark):
    rates = example_rates(spark)
    out = as_dict(state.state_annual_from_rates(rates, example_state_crosswalk(spark)), ["stusps", "year"], "value")
    expected = {
        ("AA", 2000): 11.628425, ("AA", 2001): 11.6315,
        ("BB", 2000): 10.409875, ("BB", 2001): 10.4342,
        ("CC", 2000): 0.0, ("CC", 2001): 0.0,
        ("DD", 2000): 0.0, ("DD", 2001): 0.0,
    }
    assert set(out) == set(expected)
    for k, v in expected.items():
        assert out[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_unit_annual_rates_example(spark):
    out = as_dict(state.unit_annual_rates(example_rates(spark)), ["huc12", "year"], "annual_rate")
    assert out[("010100000002", 2000)] == pytest.approx(6.5137)
    assert out[("010100000002", 2001)] == pytest.approx(6.526)
    assert out[("010100000003", 2000)] == pytest.approx(5.5246)
    assert out[("010100000003", 2001)] == pytest.approx(5.5397)
    assert out[("010100000004", 2000)] == 0.0
    assert out[("010100000005", 2001)] == 5.0


def test_state_map_layer_keeps_every_shape(spark):
    results = state.state_annual_from_rates(example_rates(spark), example_state_crosswalk(spark))
    layer = state.state_map_layer(results, example_state_layer(spark))
    rows = as_dict(layer, ["stusps", "year"], "value")
    assert rows[("EE", 2000)] is None and rows[("EE", 2001)] is None
    assert rows[("CC", 2000)] == 0.0
    assert layer.count() == 10


def _volumes(spark):
    rows = [
        (1, "F1", "W1", "10100000001", 2001, 1, K * 62),
        (2, "F2", "W1", "10100000001.0", 2001, 1, K * 124),
        (3, "F1", "W1", "010100000001", 2001, 2, K * 28),
        (4, "F3", "W2", "10100000002", 2001, 1, 999.0),
    ]
    return spark.createDataFrame([(*r, T0) for r in rows], VOLUMES)


@pytest.mark.parametrize(
    "corrected, expected",
    [
        (False, {"AA": 2.051925, "BB": 0.003375, "CC": 0.0, "DD": 0.0}),
        (True, {"AA": 2.0508, "BB": 0.0, "CC": 0.0, "DD": 0.0}),
    ],
)
def test_long_volumes_to_states(spark, corrected, expected):
    out = state.state_annual_from_volumes(_volumes(spark), example_state_crosswalk(spark), corrected=corrected)
    got = as_dict(out.where(F.col("year") == 2001), ["stusps"], "value")
    assert set(got) == {(k,) for k in expected}
    for k, v in expected.items():
        assert got[(k,)] == pytest.approx(v, rel=1e-9, abs=1e-12)
    assert out.select("dataset").distinct().collect()[0][0] == "ps_cu"


def _plants(spark):
    rows = [
        ("P1", "One", 2010, "Alpha", "AA", 1.0, 10.0),
        ("P2", "Two", 2010, "Alpha", "AA", 999.0, 20.0),
        ("P3", "Three", 2010, "Twin", "AA", 2.0, 30.0),
        ("P4", "Four", 2010, "Twin", "BB", 3.0, 40.0),
        ("P5", "Five", 2010, "Nowhere", "BB", 4.0, 50.0),
    ]
    return spark.createDataFrame(rows, PLANTS)


def test_plants_to_counties(spark):
    layer = example_county_layer(spark)
    default = as_dict(county.county_thermoelectric(_plants(spark), layer), ["county"], "cumgd")
    wd = as_dict(county.county_thermoelectric(_plants(spark), layer), ["county"], "wdmgd")
    assert default == {("Alpha",): 1.0, ("Twin",): 10.0}
    assert wd == {("Alpha",): 30.0, ("Twin",): 140.0}
    corr = county.county_thermoelectric_corrected(_plants(spark), layer)
    got = {(r.county, r.state): (r.cumgd, r.wdmgd) for r in corr.collect()}
    assert got == {("Alpha", "AA"): (1.0, 30.0), ("Twin", "AA"): (2.0, 30.0), ("Twin", "BB"): (3.0, 40.0)}


def _systems(spark):
    return spark.createDataFrame([("W1", 2010, 10000.0, 100.0, T0), ("W2", 2010, 20000.0, 150.0, T0)], SYSTEMS)


def test_supply_withdrawals_to_counties(spark):
    xw = example_wsa_crosswalk(spark)
    d = county.county_supply_withdrawal(_systems(spark), xw)
    got = {(r.county, r.state): r.wdgpd for r in d.collect()}
    assert got == {("Alpha", "AA"): pytest.approx(0.75), ("Twin", "AA"): pytest.approx(3.25)}
    c = county.county_supply_withdrawal_corrected(_systems(spark), xw)
    got = {(r.county, r.state): r.wdgpd for r in c.collect()}
    assert got == {("Alpha", "AA"): pytest.approx(0.75), ("Twin", "AA"): pytest.approx(0.25), ("Twin", "BB"): pytest.approx(3.0)}


def test_supply_consumption_to_counties(spark):
    rows = [(m, "F1", "W1", "10100000001", 2010, m, 2 * K * days(2010, m), T0) for m in range(1, 13)]
    volumes = spark.createDataFrame(rows, VOLUMES)
    xw = example_wsa_crosswalk(spark)
    d = {(r.county, r.state): r.cumgd for r in county.county_supply_consumption(volumes, xw).collect()}
    assert d == {("Alpha", "AA"): pytest.approx(0.000024), ("Twin", "AA"): pytest.approx(0.000024)}
    c = {(r.county, r.state): r.cumgd for r in county.county_supply_consumption_corrected(volumes, xw).collect()}
    assert c == {("Alpha", "AA"): pytest.approx(1.5), ("Twin", "AA"): pytest.approx(0.5)}


def _irrigation_crosswalk(spark):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    schema = StructType(
        [StructField(c, StringType()) for c in ("huc12", "county_geoid", "county_name")]
        + [StructField("frac_area_2000", DoubleType()), StructField("frac_area_2001", DoubleType())]
    )
    rows = [
        ("010100000001", "01001", "Alpha", 0.5, 1.0),
        ("010100000002", "01003", "Twin", 999.0, 1.0),
        ("010100000003", "02001", "Twin", 1.0, 1.0),
    ]
    return spark.createDataFrame(rows, schema)


def test_irrigation_to_counties(spark):
    rates = example_rates(spark, dataset="ir_wd_tot")
    xw = _irrigation_crosswalk(spark)
    years = (2000, 2001)
    d = as_dict(county.county_irrigation(rates, xw, datasets=("ir_wd_tot",), years=years), ["county_geoid", "year"], "wdmgd")
    assert set(d) == {("01001", 2000), ("01001", 2001), ("01003", 2000), ("01003", 2001)}
    assert d[("01001", 2000)] == pytest.approx(4.919355, rel=1e-6)
    assert d[("01001", 2001)] == pytest.approx(9.811828, rel=1e-6)
    assert d[("01003", 2000)] == 0.0
    assert d[("01003", 2001)] == pytest.approx(6.403226, rel=1e-6)
    c = as_dict(county.county_irrigation_corrected(rates, xw, datasets=("ir_wd_tot",), years=years), ["county_geoid", "year"], "wdmgd")
    assert c[("01001", 2000)] == pytest.approx(5.0)
    assert c[("01001", 2001)] == pytest.approx(10.0)
    assert c[("01003", 2000)] == 0.0
    assert c[("01003", 2001)] == pytest.approx(6.526027, rel=1e-6)
    assert c[("02001", 2000)] == pytest.approx(5.524590, rel=1e-6)
    assert c[("02001", 2001)] == pytest.approx(5.539726, rel=1e-6)


def test_county_map_layer_gives_namesakes_every_result(spark):
    layer = example_county_layer(spark)
    te = county.county_thermoelectric(_plants(spark), layer).select(
        F.lit("te").alias("dataset"), "county", F.lit(None).cast("string").alias("county_geoid"), "state", "year",
        F.lit("wdmgd").alias("measure"), F.col("wdmgd").alias("value"),
    )
    out = county.county_map_layer(te, layer, datasets=("te", "ps_wd"))
    twin = out.where((F.col("dataset") == "te") & (F.col("name") == "Twin")).collect()
    assert sorted(r.county_geoid for r in twin) == ["01003", "02001"]
    assert all(r.value == 140.0 and r.result_state is None for r in twin)
    empty = out.where(F.col("dataset") == "ps_wd").collect()
    assert len(empty) == 3 and all(r.value is None and r.year is None for r in empty)
