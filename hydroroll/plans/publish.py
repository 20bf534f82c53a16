"""State reports published again as more data arrives."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroroll.plans.runs import convert_counties, convert_states
from hydroroll.plans.state import report_lines, steady_state_results
from hydroroll.sources.editions import Editions
from hydroroll.sources.io import write_report_text

KEYS = ["dataset", "stusps", "year"]


def publish_state_reports(editions: Editions, results: DataFrame) -> DataFrame:
    """Publish the reports of ``results`` (dataset, stusps, year, value) in place of the edition before.

    An edition holds the ``results``, a text file per dataset under
    ``reports``, and the ``changes``: (dataset, stusps, year, old_value,
    new_value) for every row of this edition or the one before, NULL where one
    of them has none. Returns the changes.
    """
    spark, before = results.sparkSession, editions.current()

    def write(folder: str) -> None:
        results.write.parquet(os.path.join(folder, "results"))
        new = spark.read.parquet(os.path.join(folder, "results"))
        write_report_text(report_lines(new), os.path.join(folder, "reports"))
        old = spark.read.parquet(os.path.join(before, "results")) if before else new.limit(0)
        changes = old.withColumnRenamed("value", "old_value").join(new.withColumnRenamed("value", "new_value"), KEYS, "full")
        changes.select(*KEYS, "old_value", "new_value").write.parquet(os.path.join(folder, "changes"))

    return spark.read.parquet(os.path.join(editions.publish(write), "changes"))


def refresh_state_reports(editions: Editions, rates: DataFrame, crosswalk: DataFrame, volumes: DataFrame | None = None) -> DataFrame:
    """Publish the state reports over the given facts, and return the changes.

    Equal facts give equal reports, byte for byte, whatever was published before.
    """
    return publish_state_reports(editions, steady_state_results(rates, volumes, crosswalk))


def publish_conversions(editions: Editions, folder: str) -> str:
    """Run both conversions over the tables of ``folder`` as a new edition, with all reports and layers; returns its folder."""

    def write(out: str) -> None:
        convert_states(editions.spark, folder, os.path.join(out, "states"))
        convert_counties(editions.spark, folder, os.path.join(out, "counties"))

    return editions.publish(write)


def arrived_before(facts: DataFrame, moment: str) -> DataFrame:
    """The rows loaded before a moment such as ``2020-01-01T00:00:00Z``."""
    return facts.where(F.col("loaded_at") < F.lit(moment).cast("timestamp"))
