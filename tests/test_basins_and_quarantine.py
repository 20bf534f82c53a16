"""Worked examples for the basin budget, supply per person and the quarantine. All rows are made up."""

import os
from datetime import datetime

from hydroroll.plans.analysis import basin_water_budget, county_supply_per_capita
from hydroroll.plans.checks import quarantine_rate_cells

RATES = "dataset string, source_row long, huc12 string, year int, month int, rate double"
VOLUMES = "facility_id string, huc12 string, year int, month int, ps_cu_m3_mtot double"


def test_basins_add_up_their_units(spark):
    rates = spark.createDataFrame(
        [
            ("te_wd_gw", 1, '"010203040506"', 2001, 1, 8.0),
            ("te_cu_gw", 1, "10203040506", 2001, 1, 3.0),
            ("ir_wd_tot", 1, "010299999999", 2001, 1, 2.0),
            ("ir_wd_gw", 1, "010299999999", 2001, 1, 50.0),  # part of ir_wd_tot: not counted again
            ("ir_wd_tot", 1, "total", 2001, 1, 70.0),
        ],
        RATES,
    )
    volumes = spark.createDataFrame([("f", "020000000001", 2001, 1, 3785.41178 * 31 * 4)], VOLUMES)
    found = {(r.level, r.basin): tuple(r)[3:] for r in basin_water_budget(rates, volumes).collect()}
    assert found[2, "01"] == found[4, "0102"] == (2, 10.0, 3.0, 7.0)
    assert found[6, "010203"] == found[12, "010203040506"] == (1, 8.0, 3.0, 5.0)
    assert found[2, "02"] == (1, 0.0, 4.0, -4.0)
    assert len(found) == 2 + 2 + 4 * 3


def test_supply_per_person_takes_the_latest_record(spark):
    early, late = datetime(2010, 1, 1), datetime(2011, 1, 1)
    systems = spark.createDataFrame(
        [("a", 2009, 100.0, 50.0, early), ("a", 2009, 200.0, 60.0, late), ("b", 2009, 100.0, 90.0, early), ("c", 2009, 999.0, 70.0, early), ("d", 2009, 0.0, 10.0, early)],
        "sys_id string, year int, pop double, est_per_capita double, loaded_at timestamp",
    )
    links = [("a", "Lake", "Ohio", 0.5), ("b", "Lake", "Ohio", 1.0), ("c", "Lake", "Ohio", 1.0), ("a", "Lake", "Utah", None), ("d", "Lake", "Utah", 1.0)]
    areas = spark.createDataFrame(links, "wsa_agidf string, name string, state_name string, fraction double")
    found = {r.state: (r.pop_served, round(r.wd_mgd, 9), r.gallons_per_person) for r in county_supply_per_capita(systems, areas).collect()}
    assert found == {"Ohio": (200.0, 0.015, 75.0), "Utah": (0.0, 0.0, None)}


def test_quarantine_and_valid_cells_make_up_the_input(spark, scratch):
    cells = [("x", 1), ("010203040506", 13), ("010203040506", 1), ("010203040506", 1), ("10203040506", 2), ("010203040506", 1), ("010203040506", 1), ("010203040506", 1)]
    values = [1.0, 1.0, None, float("nan"), 999.0, -1.0, 0.5, 0.5]
    rates = spark.createDataFrame([("ir_cu", 1, unit, 2001, month, v) for (unit, month), v in zip(cells, values, strict=True)], RATES)
    valid, quarantined = quarantine_rate_cells(rates, os.path.join(scratch, "quarantine"))
    assert sorted(r.reason for r in quarantined.collect()) == ["bad_id", "bad_month", "empty", "nan", "negative", "no_data_code"]
    assert [tuple(r) for r in valid.collect()] == [("ir_cu", 1, "010203040506", 2001, 1, 0.5)] * 2
    both = valid.union(quarantined.drop("reason"))
    assert both.exceptAll(rates).isEmpty() and rates.exceptAll(both).isEmpty()
