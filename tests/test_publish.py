"""Reports as exact text, and editions that replace each other."""

import os
import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hydroroll import jobs
from hydroroll.plans.publish import arrived_before, publish_conversions, refresh_state_reports
from hydroroll.plans.state import report_lines
from hydroroll.sources import fs
from hydroroll.sources.editions import Editions
from hydroroll.sources.tables import Tables


def report_files(folder):
    return {p.parent.name: p.read_bytes() for p in Path(folder).glob("dataset=*/part-*")}


def test_report_files_are_the_same_bytes_however_rows_are_dealt_out(spark, data_root, scratch):
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in 2, 7:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            lines = jobs.state_report_text(spark, f"{data_root}/odd", f"{scratch}/{partitions}").orderBy("line").collect()
            found.append(report_files(f"{scratch}/{partitions}"))
            assert found[-1] == {f"dataset={d}": "".join(f"{r.text}\n" for r in lines if r.dataset == d).encode() for d in {r.dataset for r in lines}}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) == 12


def test_report_has_its_own_years_only(spark):
    results = spark.createDataFrame([("a", "TX", 1999, 1.0), ("a", "TX", 2001, 0.5), ("a", "AL", 2001, 0.0), ("b", "TX", 2003, 2.0)], "dataset string, stusps string, year int, value double")
    rows = {(r.dataset, r.line): r.text for r in report_lines(results).collect()}
    assert rows == {("a", 0): "stusps,year2001", ("a", 1): "AL,0.0", ("a", 2): "TX,0.5", ("b", 0): "stusps,year2003", ("b", 1): "TX,2.0"}


def test_refreshed_reports_equal_those_of_a_single_run(spark, data_root, scratch):
    t = Tables(spark, f"{data_root}/sf0.001")
    editions = Editions(spark, f"{scratch}/twice")
    early = refresh_state_reports(editions, arrived_before(t.watershed_rates, "2010-01-01T00:00:00Z"), t.state_crosswalk)
    assert early.where("old_value is not null").count() == 0
    first, old = editions.current(), {(r.dataset, r.stusps, r.year): r.new_value for r in early.collect()}
    changes = refresh_state_reports(editions, t.watershed_rates, t.state_crosswalk).collect()
    once = Editions(spark, f"{scratch}/once")
    refresh_state_reports(once, t.watershed_rates, t.state_crosswalk)
    assert report_files(f"{editions.current()}/reports") == report_files(f"{once.current()}/reports") != {}
    assert {(r.dataset, r.stusps, r.year): r.old_value for r in changes if r.old_value is not None} == old
    assert not os.path.exists(first) and any(r.old_value != r.new_value for r in changes)


@pytest.mark.parametrize("step", ["write", "switch"])
def test_a_stop_leaves_the_edition_before(spark, scratch, monkeypatch, step):
    editions = Editions(spark, scratch)
    editions.publish(lambda folder: fs.write_text(spark, f"{folder}/file", "one"))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        if step == "switch":
            patched.setattr(fs, "write_text", stop)
        with pytest.raises(OSError, match="stopped"):
            editions.publish(stop if step == "write" else lambda folder: None)
    assert fs.read_text(spark, f"{Editions(spark, scratch).current()}/file") == "one"
    # Another run may replace the edition, but removes nothing that it didn't make.
    old = editions.current()
    Editions(spark, scratch).publish(lambda folder: fs.write_text(spark, f"{folder}/file", "two"))
    assert fs.read_text(spark, f"{editions.current()}/file") == "two" and fs.exists(spark, old)


def test_conversions_are_published_whole(spark, data_root, scratch):
    folder = publish_conversions(Editions(spark, scratch), f"{data_root}/sf0.001")
    assert len(fs.list_names(spark, f"{folder}/states/reports")) == 12 and len(fs.list_names(spark, f"{folder}/counties/layers")) == 5
    assert spark.read.parquet(f"{folder}/states/results").where(F.col("value") > 0).count() > 0
