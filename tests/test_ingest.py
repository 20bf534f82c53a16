"""Fact tables written from CSV files. All files here are made up for the tests."""

import os

import pytest

from hydroroll.plans.runs import REQUIRED
from hydroroll.sources.ingest import ingest_tables, ingest_wide_series
from hydroroll.sources.tables import read_table


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write(text)
    return path


def test_column_order_of_a_series_does_not_matter(spark, scratch):
    first = write(scratch, "first.csv", "year,month,010101010101,020202020202\n2001,1,1.5,\n2001,1,2.5,n/a\n2001,2,999,4\n")
    mixed = write(scratch, "mixed.csv", '020202020202, "MONTH",010101010101,Year \n,1,1.5,2001\nn/a,1,2.5,2001\n4,2,999,2001\n')
    ingest_wide_series(spark, {"first": first, "mixed": mixed}, os.path.join(scratch, "facts"))
    cells = read_table(spark, os.path.join(scratch, "facts"), "watershed_rates").orderBy("source_row", "huc12")
    found = {d: [(r.huc12, r.year, r.month, r.rate) for r in cells.where(cells.dataset == d).collect()] for d in ("first", "mixed")}
    assert found["first"] == found["mixed"]
    assert found["first"] == [
        ("010101010101", 2001, 1, 1.5),
        ("020202020202", 2001, 1, None),
        ("010101010101", 2001, 1, 2.5),
        ("020202020202", 2001, 1, None),
        ("010101010101", 2001, 2, 999.0),
        ("020202020202", 2001, 2, 4.0),
    ]


def test_a_series_without_month_is_an_error(spark, scratch):
    path = write(scratch, "no-month.csv", "year,010101010101\n2001,1.5\n")
    with pytest.raises(Exception, match="no header with year, month"):
        ingest_wide_series(spark, {"x": path}, os.path.join(scratch, "no-month"))


def test_table_text_stays_and_numbers_are_read(spark, scratch):
    path = write(scratch, "plants.csv", ' WD_mgd,"County",state,YEAR,cu_mgd\n1.5,"St. John\'s, East ",LA,2010,n/a\n,007,,2010.0,888\n')
    ingest_tables(spark, {"plant_years": path}, REQUIRED, os.path.join(scratch, "plants"))
    rows = read_table(spark, os.path.join(scratch, "plants"), "plant_years").select("year", "county", "state", "cu_mgd", "wd_mgd")
    assert [tuple(r) for r in rows.orderBy("county").collect()] == [(2010, "007", None, 888.0, None), (2010, "St. John's, East ", "LA", None, 1.5)]
