"""Plan checks: no Python in any job, pruned and filtered scans."""

import inspect

import pytest
from pyspark.sql import functions as F

from hydroroll import jobs
from hydroroll.plans import state

JOBS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in JOBS if n != "unit_matrix_export"])
def test_no_python_in_plan(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_text(jobs.state_annual_from_rates(spark, f"{data_root}/sf0.001"))
    rate_scans = [line for line in plan.splitlines() if "watershed_rates" in line]
    assert rate_scans and all("loaded_at" not in line for line in rate_scans)


def test_dataset_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(jobs.county_irrigation(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [In(dataset" in plan or "PushedFilters: [IsNotNull(dataset), In(dataset" in plan or "In(dataset, [ir_cu,ir_wd_tot])" in plan


@pytest.mark.parametrize("name", ["state_annual_from_rates", "state_annual_from_volumes", "state_annual_report", "state_map_layer", "state_mass_balance", "state_coverage"])
def test_facts_are_not_scanned_again_for_the_calendar(spark, data_root, name):
    """The calendar, or all unit rates, come from a stored copy, so what is left reads each fact table once at most."""
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert all(sum(f"/{table}.parquet" in line for line in scans) <= 1 for table in ("watershed_rates", "supply_volumes"))


def test_filled_series_is_made_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(state, "ROWS_PER_TASK", 1000)
    # Made-up units that report in their first and last month only.
    rates = spark.range(400).selectExpr("if(id < 200, 'ir_cu', 'te_wd_gw') dataset", "id % 2 source_row", "cast(100000000000 + id div 2 as string) huc12", "int(2001 + id % 2 * 9) year", "1 month", "1.0D rate")
    sizes = [r["count"] for r in state.filled_monthly_series(rates).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 200 * 109 and max(sizes) < 5000
