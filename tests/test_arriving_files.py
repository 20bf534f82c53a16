"""Reports kept current while files arrive, in any order and with stops between."""

import os

import pytest
from pyspark.sql import functions as F

from hydroroll.plans.state import state_results
from hydroroll.streaming import files
from tests.frames import assert_same_rows

# Made-up series: units and column orders differ, a month is repeated, cells are missing.
FILES = {
    "dataset=ir_cu/a.csv": 'year,month,010000000001,"020000000002"\n2001,1,1.5,999\n2001,2,,2.25\n2001,2,3,n/a\n',
    "dataset=ir_cu/b.csv": "020000000002,MONTH,Year,30000000003\n4.0,7,2001,0.5\n1.0,1,2002,NaN\n",
    "dataset=te_wd_gw/a.csv": "year,month,010000000001\n2001,12,7\n",
    "dataset=ps_cu/a.csv": "facility_id,year,month,huc12,ps_cu_m3_mtot\nf1,2001,1,10000000001.0,50000\nf2,2001,1,010000000001,70000\nf1,2001,2,,100\n",
    "dataset=ps_cu/b.csv": 'ps_cu_m3_mtot,huc12,month,year,facility_id,note\n90000,20000000002,3,2001,f3,"a, b"\n,20000000002,4,2001,f3,x\n',
}
RATES = [
    ("ir_cu", 1, "010000000001", 2001, 1, 1.5), ("ir_cu", 1, '"020000000002"', 2001, 1, 999.0), ("ir_cu", 2, "010000000001", 2001, 2, None), ("ir_cu", 2, "020000000002", 2001, 2, 2.25),
    ("ir_cu", 3, "010000000001", 2001, 2, 3.0), ("ir_cu", 3, "020000000002", 2001, 2, None), ("ir_cu", 4, "020000000002", 2001, 7, 4.0), ("ir_cu", 4, "30000000003", 2001, 7, 0.5),
    ("ir_cu", 5, "020000000002", 2002, 1, 1.0), ("ir_cu", 5, "30000000003", 2002, 1, float("nan")), ("te_wd_gw", 1, "010000000001", 2001, 12, 7.0),
]
VOLUMES = [("f1", "10000000001.0", 2001, 1, 50000.0), ("f2", "010000000001", 2001, 1, 70000.0), ("f1", None, 2001, 2, 100.0), ("f3", "20000000002", 2001, 3, 90000.0), ("f3", "20000000002", 2001, 4, None)]


def reports(spark, root):
    crosswalk = spark.createDataFrame([("010000000001", "TX", 0.5), ("020000000002", "TX", 1.0), ("030000000003", "OK", 0.25)], "huc12 string, stusps string, frac2 double")
    return files.ArrivingReports(spark, f"{root}/state", crosswalk, F.regexp_extract("source_file", "dataset=([^/]+)", 1))


def put(root, name):
    path = f"{root}/in/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(FILES[name])


@pytest.mark.parametrize("order", [1, -1])
def test_files_in_any_order_give_the_result_of_all_rows(spark, scratch, monkeypatch, order):
    target, names = reports(spark, scratch), list(FILES)[::order]
    put(scratch, names[0])
    files.run_file_stream(target, f"{scratch}/in", f"{scratch}/checkpoint")
    put(scratch, names[1])

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:  # its sums are in place by then, its reports aren't
        patched.setattr(files, "publish_state_reports", stop)
        with pytest.raises(Exception, match="stopped"):
            files.run_file_stream(target, f"{scratch}/in", f"{scratch}/checkpoint")
    for name in names[2:]:
        put(scratch, name)
    again = reports(spark, scratch)
    files.run_file_stream(again, f"{scratch}/in", f"{scratch}/checkpoint", files_at_once=2)
    rates = spark.createDataFrame(RATES, "dataset string, source_row long, huc12 string, year int, month int, rate double")
    volumes = spark.createDataFrame(VOLUMES, "facility_id string, huc12 string, year int, month int, ps_cu_m3_mtot double")
    found = spark.read.parquet(f"{again.editions.current()}/results")
    assert_same_rows(found.toPandas(), state_results(rates, volumes, again.crosswalk).toPandas())
