"""Rate cells arriving late: unit annual rates and state totals kept current.

State kept per batch (all small compared with the cells):

* ``unit_sums``: per (dataset, unit, year) the sum of rate x days and the
  count of valid cells;
* ``lines``: one row per (dataset, line) with its year and month;
* ``unit_rates``: the rounded day-weighted annual rate of every unit;
* ``state_totals``: per (dataset, state, year) the apportioned sum.

A batch touches some (dataset, year) pairs; only those are recomputed, as
a late cell changes its unit's volume and a late line changes the day
denominator of every unit of its dataset and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from hydroroll.functions.units import round_half_even
from hydroroll.operators.crosswalk import apportion
from hydroroll.plans.cells import rate_cells
from hydroroll.streaming.store import VersionedStore

UNIT_SUMS = StructType(
    [StructField("dataset", StringType()), StructField("huc12", StringType()), StructField("year", IntegerType()), StructField("volume", DoubleType()), StructField("n_valid", LongType())]
)
LINES = StructType(
    [StructField("dataset", StringType()), StructField("source_row", LongType()), StructField("year", IntegerType()), StructField("month", IntegerType()), StructField("days", IntegerType())]
)
UNIT_RATES = StructType(
    [StructField("dataset", StringType()), StructField("huc12", StringType()), StructField("year", IntegerType()), StructField("annual_rate", DoubleType())]
)
STATE_TOTALS = StructType(
    [StructField("dataset", StringType()), StructField("stusps", StringType()), StructField("year", IntegerType()), StructField("value", DoubleType())]
)


PARTS = ("dataset", "year")


class RateTotals:
    """Unit annual rates (and state totals when a crosswalk is given) kept
    current from batches of watershed rate cells.

    Every table is partitioned by (dataset, year); a batch rewrites only the
    partitions of the dataset-years its cells belong to.
    """

    def __init__(self, spark: SparkSession, root: str, crosswalk: DataFrame | None = None):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.crosswalk = crosswalk

    def unit_rates(self) -> DataFrame:
        return self.store.read("unit_rates", UNIT_RATES, PARTS)

    def state_totals(self) -> DataFrame:
        return self.store.read("state_totals", STATE_TOTALS, PARTS)

    def apply(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge one batch of cells; False when it was applied before."""
        if self.store.is_applied(batch_id):
            return False
        cells = rate_cells(batch).persist()
        kept = [cells]
        try:
            # The dataset-years of one batch: at most datasets x years rows.
            replaced = [tuple(r) for r in cells.select(*PARTS).distinct().collect()]
            if not replaced:
                self.store.commit(batch_id, {})
                return True
            touched = F.broadcast(self.spark.createDataFrame(replaced, "dataset string, year int"))
            delta = cells.groupBy("dataset", "huc12", "year").agg(
                F.sum(F.col("rate") * F.col("days")).alias("volume"), F.count("rate").alias("n_valid")
            )
            sums = (
                self.store.read("unit_sums", UNIT_SUMS, PARTS)
                .join(touched, list(PARTS), "left_semi")
                .unionByName(delta)
                .groupBy("dataset", "huc12", "year")
                .agg(F.sum("volume").alias("volume"), F.sum("n_valid").alias("n_valid"))
                .persist()
            )
            kept.append(sums)
            new_lines = cells.groupBy("dataset", "source_row").agg(
                F.min("year").alias("year"), F.min("month").alias("month"), F.min("days").alias("days")
            )
            lines = (
                self.store.read("lines", LINES, PARTS)
                .join(touched, list(PARTS), "left_semi")
                .unionByName(new_lines)
                .dropDuplicates(["dataset", "source_row"])
                .persist()
            )
            kept.append(lines)
            cal = lines.groupBy("dataset", "year").agg(F.sum("days").alias("denom_days"))
            rates = sums.join(cal, list(PARTS)).select(
                "dataset", "huc12", "year",
                round_half_even(F.coalesce("volume", F.lit(0.0)) / F.col("denom_days")).alias("annual_rate"),
            )
            tables = {
                "unit_sums": (sums, PARTS, replaced),
                "lines": (lines, PARTS, replaced),
                "unit_rates": (rates, PARTS, replaced),
            }
            if self.crosswalk is not None:
                totals = apportion(rates, self.crosswalk, "huc12", "stusps", "frac2", "annual_rate", periods=touched).select(
                    "dataset", "stusps", "year", "value"
                )
                tables["state_totals"] = (totals, PARTS, replaced)
            self.store.commit(batch_id, tables)
            return True
        finally:
            for df in kept:
                df.unpersist()


def run_rate_stream(stream: DataFrame, totals: RateTotals, checkpoint: str, available_now: bool = True):
    """Feed a streaming DataFrame of rate cells into ``totals``.

    ``checkpoint`` holds the stream's offsets, so a restarted query resumes
    after the last batch it finished; a batch replayed after a stop between
    the commit and the offset log is skipped by its id.
    """
    totals.store.claim(checkpoint)
    writer = stream.writeStream.foreachBatch(lambda df, bid: totals.apply(df, bid)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
