"""State reports kept current while CSV files arrive.

Files come in any order, each with units and columns of its own. Every line
belongs to one file, and all that the annual means need adds up over lines: a
unit's volume and the days of a series' lines, or for facility volumes the sum
and number of rates in a month. So each batch of files leaves a small table of
sums that is never changed again, and the reports follow from all of them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroroll.functions.masks import NO_DATA_CODES
from hydroroll.functions.text import csv_fields
from hydroroll.functions.units import days_in_month, round_half_even
from hydroroll.operators.aggregate import steady_sum, zero_sum
from hydroroll.operators.calendar import line_calendar, month_calendar
from hydroroll.operators.crosswalk import apportion
from hydroroll.plans.cells import VOLUME_DATASET, rate_cells, volume_rows
from hydroroll.plans.publish import publish_state_reports
from hydroroll.sources import fs
from hydroroll.sources.editions import Editions
from hydroroll.sources.io import wide_cells, wide_lines

SUMS = {
    "volumes": "dataset string, huc12 string, year int, volume double",
    "days": "dataset string, year int, days long",
    "months": "huc12 string, year int, month int, rates double, n long",
}
VOLUME_COLUMNS = {"huc12": "string", "facility_id": "string", "year": "int", "month": "int", "ps_cu_m3_mtot": "double"}


def headed_rows(lines: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``columns`` (name: type) of headed CSV ``lines`` (source_file, value), found by each file's own header.

    The header is the line that names the first of ``columns``. Records don't
    span lines here. Texts that are no number become NULL.
    """
    first = next(iter(columns))
    fields = lines.select("source_file", csv_fields("value").alias("fields"), F.lower("value").contains(first).alias("named"))
    named = F.transform("fields", lambda x: F.lower(F.trim(x)))
    # Most lines don't hold the name at all, and are not searched field by field.
    fields = fields.withColumn("header", F.col("named") & F.array_contains(named, first))
    places = [F.array_position(named, name).alias(f"at_{name}") for name in columns]
    headers = fields.where("header").select("source_file", *places)
    rows = fields.where("not header").join(headers, "source_file")
    return rows.select(*(F.try_element_at("fields", F.col(f"at_{n}").cast("int")).try_cast(t).alias(n) for n, t in columns.items()))


class ArrivingReports:
    """State reports over all files seen so far, in the folder ``root``.

    ``dataset`` gives a file's series from its path; files of facility volumes
    are those of ``ps_cu``.
    """

    def __init__(self, spark: SparkSession, root: str, crosswalk: DataFrame, dataset: Column):
        self.spark, self.root, self.crosswalk, self.dataset = spark, root, crosswalk, dataset
        self.editions = Editions(spark, os.path.join(root, "reports"))

    def apply(self, lines: DataFrame, batch: int) -> None:
        """Take in the ``lines`` (source_file, value) of one batch of whole files, and publish the reports anew.

        The sums of a batch appear whole or not at all, and a batch that comes
        again after a stop finds them in place.
        """
        place = os.path.join(self.root, "sums", f"batch={batch}")
        if not fs.exists(self.spark, place):
            staged = os.path.join(self.root, "_staging", uuid.uuid4().hex)
            for name, sums in self.sums(lines).items():
                sums.write.parquet(os.path.join(staged, name))
            fs.publish(self.spark, staged, place)
        publish_state_reports(self.editions, self.results())

    def sums(self, lines: DataFrame) -> dict[str, DataFrame]:
        is_volume = self.dataset == VOLUME_DATASET
        wide = lines.where(~is_volume)
        cells = rate_cells(wide_cells(wide).withColumn("dataset", self.dataset))
        rows = volume_rows(headed_rows(lines.where(is_volume), VOLUME_COLUMNS)).where("rate is not null")
        return {
            "volumes": cells.groupBy("dataset", "huc12", "year").agg(F.coalesce(steady_sum(F.col("rate") * F.col("days")), F.lit(0.0)).alias("volume")),
            "days": line_calendar(wide_lines(wide).withColumn("dataset", self.dataset)).select("dataset", "year", F.col("denom_days").alias("days")),
            "months": rows.groupBy("huc12", "year", "month").agg(steady_sum(F.col("rate")).alias("rates"), F.count("*").alias("n")),
        }

    def _all(self, name: str) -> DataFrame:
        return self.spark.read.schema(SUMS[name]).parquet(os.path.join(self.root, "sums", "batch=*", name))

    def results(self) -> DataFrame:
        """(dataset, stusps, year, value) over all batches taken in."""
        days = self._all("days").groupBy("dataset", "year").agg(F.sum("days").alias("days"))
        volumes = self._all("volumes").groupBy("dataset", "huc12", "year").agg(steady_sum(F.col("volume")).alias("volume"))
        months = self._all("months").groupBy("huc12", "year", "month").agg((steady_sum(F.col("rates")) / F.sum("n")).alias("rate"))
        own_days = month_calendar(months).select(F.lit(VOLUME_DATASET).alias("dataset"), "year", F.col("denom_days").alias("days"))
        used = F.when(~F.col("rate").isin(*NO_DATA_CODES), F.col("rate")) * days_in_month("year", "month")
        volumes = volumes.unionByName(months.groupBy("huc12", "year").agg(zero_sum(used).alias("volume")).withColumn("dataset", F.lit(VOLUME_DATASET)))
        days = days.union(own_days)
        annual = volumes.join(days, ["dataset", "year"]).withColumn("annual_rate", round_half_even(F.col("volume") / F.col("days")))
        return apportion(annual, self.crosswalk, "huc12", "stusps", "frac2", "annual_rate", periods=days).select("dataset", "stusps", "year", "value")


def run_file_stream(reports: ArrivingReports, folder: str, checkpoint: str, files_at_once: int = 1000) -> None:
    """Take in all files under ``folder`` that the stream of ``checkpoint`` hasn't read yet.

    A file is read in one batch, whole. Start it again when more have arrived.
    """
    source = reports.spark.readStream.option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_at_once).text(folder)
    lines = source.select("value", F.col("_metadata.file_path").alias("source_file"))
    query = lines.writeStream.foreachBatch(reports.apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
