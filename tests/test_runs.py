"""Restartable conversions: outputs, ordering, reruns after a stop."""

import glob
import hashlib
import os
import shutil

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from hydroroll.plans.runs import convert_counties, convert_states, validate_schema


def digest(root):
    out = {}
    for f in sorted(glob.glob(os.path.join(root, "**", "*"), recursive=True)):
        name = os.path.basename(f)
        if os.path.isfile(f) and not name.startswith(".") and "_staging" not in f:
            out[os.path.relpath(f, root)] = hashlib.md5(open(f, "rb").read()).hexdigest()
    return out


def test_state_run_writes_ordered_reports_and_restarts(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "state")
    results = convert_states(spark, folder, out)
    assert results.select("dataset").distinct().count() == 12
    reports = sorted(os.listdir(os.path.join(out, "reports")))
    assert len(reports) == 12 and len(os.listdir(os.path.join(out, "layers"))) == 12
    lines = open(glob.glob(os.path.join(out, "reports", "te_cu_gw", "*.csv"))[0]).read().splitlines()
    assert lines[0].startswith("stusps,year2008") and "year2007" not in lines[0]
    states = [line.split(",")[0] for line in lines[1:]]
    assert states == sorted(states)
    before = digest(out)
    assert not os.path.exists(os.path.join(out, "_staging")) or not os.listdir(os.path.join(out, "_staging"))
    # A second run into a copy that misses one report (as after a stop
    # before that report was published) writes only that report.
    copy = os.path.join(scratch, "state-copy")
    shutil.copytree(out, copy, ignore=lambda d, names: ["ps_cu"] if os.path.basename(d) == "reports" else [])
    assert not os.path.exists(os.path.join(copy, "reports", "ps_cu"))
    convert_states(spark, folder, copy)
    assert digest(copy) == before


def test_county_run_writes_five_reports(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "county")
    results = convert_counties(spark, folder, out)
    assert sorted(r[0] for r in results.select("dataset").distinct().collect()) == ["ir_cu", "ir_wd_tot", "ps_cu", "ps_wd", "te"]
    assert sorted(os.listdir(os.path.join(out, "reports"))) == ["ir_cu", "ir_wd_tot", "ps_cu", "ps_wd", "te"]
    header = open(glob.glob(os.path.join(out, "reports", "te", "*.csv"))[0]).readline().strip().split(",")
    assert header[0] == "county" and header[1] == "cumgd2008" and header[14] == "wdmgd2008"
    before = digest(out)
    convert_counties(spark, folder, out)
    assert digest(out) == before


def test_schema_check_rejects_missing_columns(spark):
    df = spark.createDataFrame([("x",)], StructType([StructField("huc12", StringType())]))
    with pytest.raises(ValueError, match="stusps missing"):
        validate_schema(df, "state_crosswalk")


def test_convert_datasets_runs_both_conversions(spark, data_root, scratch):
    from hydroroll.plans.runs import convert_datasets

    out = os.path.join(scratch, "all")
    states, counties = convert_datasets(spark, os.path.join(data_root, "sf0.001"), out)
    assert states.count() > 0 and counties.count() > 0
    assert sorted(os.listdir(out)) == ["counties", "states"]
    assert len(os.listdir(os.path.join(out, "states", "reports"))) == 12
    assert len(os.listdir(os.path.join(out, "counties", "layers"))) == 5


def test_publish_never_replaces_an_existing_folder(spark, scratch):
    from hydroroll.sources import fs

    staged, final = os.path.join(scratch, "staged"), os.path.join(scratch, "out", "final")
    os.makedirs(staged)
    open(os.path.join(staged, "a.txt"), "w").write("new")
    os.makedirs(final)
    open(os.path.join(final, "a.txt"), "w").write("old")
    assert not fs.publish(spark, staged, final)
    assert open(os.path.join(final, "a.txt")).read() == "old"
    other = os.path.join(scratch, "out", "other")
    assert fs.publish(spark, staged, other)
    assert open(os.path.join(other, "a.txt")).read() == "new" and not os.path.exists(staged)


def test_run_refuses_outputs_of_other_inputs_and_repeated_layer_rows(spark, data_root, scratch):
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder)
    os.chmod(folder, 0o755)
    first = convert_counties(spark, folder, out)
    assert first.columns[0] == "dataset"
    plants = spark.read.parquet(os.path.join(folder, "plant_years.parquet"))
    other = os.path.join(scratch, "other")
    shutil.copytree(folder, other, ignore=lambda d, names: ["plant_years.parquet", "county_layer.parquet"])
    plants.limit(5).write.parquet(os.path.join(other, "plant_years.parquet"))
    layer = spark.read.parquet(os.path.join(folder, "county_layer.parquet"))
    layer.write.parquet(os.path.join(other, "county_layer.parquet"))
    with pytest.raises(ValueError, match="other inputs"):
        convert_counties(spark, other, out)
    layer.limit(1).write.mode("append").parquet(os.path.join(other, "county_layer.parquet"))
    with pytest.raises(ValueError, match="not unique"):
        convert_counties(spark, other, os.path.join(scratch, "new"))
