"""Settled plant counties, water transfers, dependence on watersheds and drivers of change."""

import pytest

from hydroroll import jobs
from hydroroll.plans import analysis
from hydroroll.plans.county import county_thermoelectric_corrected
from hydroroll.plans.plants import settled_counties, with_settled_counties
from hydroroll.plans.supply import source_water_dependence, supply_transfers

LAYER = [("01001", "Ada", "ID"), ("01002", "Doña Ana", "NM"), ("01003", "Ada", "OK")]
PLANTS = "plant_id string, year int, county string, state string, wd_mgd double, cu_mgd double"


@pytest.fixture()
def layer(spark):
    return spark.createDataFrame(LAYER, "county_geoid string, name string, stusps string")


def test_a_plant_gets_the_county_that_most_records_name(spark, layer):
    rows = [
        ("a", 2008, "Ada", "ID", 1.0, 0.0),
        ("a", 2009, "ADA\t", "id ", 2.0, 0.0),
        ("a", 2010, None, "ID", 4.0, 0.0),
        ("a", 2011, "Adda", "ID", 999.0, 0.0),
        ("b", 2008, "Ada", "OK", 1.0, 0.0),
        ("b", 2009, "Ada", "ID", 1.0, 0.0),
        ("c", 2008, "Dona Ana", "NM", 1.0, 0.0),
    ]
    plants = spark.createDataFrame(rows, PLANTS)
    settled = settled_counties(plants, layer)
    assert {tuple(r) for r in settled.collect()} == {("a", "01001", 2, 4, 3, 6.0), ("b", "01001", 1, 2, 0, 0.0), ("c", None, 0, 1, 0, 0.0)}
    mended = with_settled_counties(plants, settled, layer)
    assert mended.columns == plants.columns and mended.count() == 7
    found = county_thermoelectric_corrected(mended, layer).where("county_geoid = '01001'").collect()
    assert {r.year: r.wdmgd for r in found} == {2008: 2.0, 2009: 3.0, 2010: 4.0, 2011: 0.0}


def test_the_written_plants_are_all_there(spark, data_root, scratch):
    settled = jobs.plant_county_repair(spark, f"{data_root}/sf0.01", scratch)
    written, given = (spark.read.parquet(f"{path}/plant_years.parquet") for path in (scratch, f"{data_root}/sf0.01"))
    layer = spark.read.parquet(f"{data_root}/sf0.01/county_layer.parquet")
    assert written.schema == given.schema and written.count() == given.count()
    kept = written.join(layer, (written.state == layer.stusps) & (written.county == layer.name)).count()
    assert kept == settled.where("county_geoid is not null").selectExpr("sum(n_rows)").first()[0]


VOLUMES = "huc12 string, wsa_agidf string, year int, ps_cu_m3_mtot double"


def test_water_without_a_state_stays_in_the_account(spark, layer):
    rows = [("1.0", "w", 2001, 3785.41178), ("x", "w", 2001, 3785.41178), (None, None, 2001, 3785.41178), ("1", "w", 2001, 888.0)]
    units = spark.createDataFrame([("000000000001", "ID", 0.5), ("000000000001", "NM", None)], "huc12 string, stusps string, frac2 double")
    areas = spark.createDataFrame([("w", "01002", 0.75), ("w", "01001", 0.25), ("w", "99999", 0.5)], "wsa_agidf string, county_geoid string, fraction double")
    found = supply_transfers(spark.createDataFrame(rows, VOLUMES), units, areas, layer).collect()
    expected = {("ID", "NM"): 0.375, ("ID", "ID"): 0.125, (None, "NM"): 0.75, (None, "ID"): 0.25, (None, None): 1.0}
    assert {(r.from_state, r.to_state): pytest.approx(r.mg) for r in found} == expected


def test_people_add_up_to_the_population_served(spark):
    rows = [("1", "w", 2001, 3.0), ("2", "w", 2001, 1.0), ("2", "v", 2001, 5.0), ("3", "v", 2001, 0.0), ("3", "u", 2001, 1.0)]
    systems = [("w", 2001, 100.0, 1.0, 1), ("v", 2001, 7.0, 1.0, 1), ("v", 2001, 10.0, 1.0, 2), ("u", 2001, 999.0, 1.0, 1)]
    systems = spark.createDataFrame(systems, "sys_id string, year int, pop double, est_per_capita double, loaded_at int")
    found = source_water_dependence(spark.createDataFrame(rows, VOLUMES), systems).collect()
    assert {(r.huc12[-1], r.n_areas, r.people, r.people_sole) for r in found} == {("1", 1, 75.0, 0.0), ("2", 2, 35.0, 10.0)}


def test_changes_add_up_to_those_of_the_states(spark, data_root):
    drivers = jobs.state_change_drivers(spark, f"{data_root}/sf0.01").collect()
    values = {(r.dataset, r.stusps, r.year): r.value for r in jobs.state_annual_from_rates(spark, f"{data_root}/sf0.01").collect()}
    top = analysis.state_change_drivers(*(spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("watershed_rates", "state_crosswalk")), k=2)
    assert {tuple(r) for r in top.collect()} == {tuple(r) for r in drivers if r["rank"] <= 2} != {tuple(r) for r in drivers}
    for r in drivers:
        assert r.state_change == pytest.approx(values[r.dataset, r.stusps, r.year] - values[r.dataset, r.stusps, r.year - 1], abs=1e-5)
