"""Supply records arriving late: county consumption and withdrawals kept
current.

* Facility volumes: each ``record_id`` is applied once. The stream drops
  repeated ids with Spark's streaming deduplication (its state store keeps
  the ids seen, checkpointed with the query); batches are reduced to
  per-(service area, year) sums before they are merged.
* System records: revisions replace earlier versions. The store keeps the
  current version of each (system, year); a batch re-selects the latest
  version for the keys it touches and recomputes the county totals of the
  years it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

from hydroroll.operators.aggregate import zero_sum
from hydroroll.plans.cells import service_area_rows
from hydroroll.plans.checks import latest_system_years
from hydroroll.plans.county import county_supply_withdrawal_corrected
from hydroroll.streaming.store import VersionedStore

AREA_SUMS = StructType([StructField("wsa_agidf", StringType()), StructField("year", IntegerType()), StructField("r", DoubleType())])
COUNTY_CU = StructType(
    [StructField("county", StringType()), StructField("year", IntegerType()), StructField("state", StringType()), StructField("cumgd", DoubleType())]
)
LATEST = StructType(
    [
        StructField("sys_id", StringType()),
        StructField("year", IntegerType()),
        StructField("pop", DoubleType()),
        StructField("est_per_capita", DoubleType()),
        StructField("loaded_at", TimestampType()),
    ]
)
COUNTY_WD = StructType(
    [StructField("state", StringType()), StructField("county", StringType()), StructField("year", IntegerType()), StructField("wdgpd", DoubleType())]
)


YEAR = ("year",)


def _touched_years(spark: SparkSession, df: DataFrame) -> tuple[list[tuple], DataFrame]:
    """The years of one batch, as values and as a broadcast frame."""
    years = [tuple(r) for r in df.select("year").distinct().collect()]
    return years, F.broadcast(spark.createDataFrame(years, "year int"))


class SupplyConsumption:
    """County supply consumption (default formulas) from volume batches;
    tables partitioned by year."""

    def __init__(self, spark: SparkSession, root: str, crosswalk: DataFrame):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.links = crosswalk.select("wsa_agidf", F.col("name").alias("county"), F.col("state_name").alias("state"))

    def result(self) -> DataFrame:
        return self.store.read("county_cu", COUNTY_CU, YEAR)

    def apply(self, batch: DataFrame, batch_id: int) -> bool:
        if self.store.is_applied(batch_id):
            return False
        delta = service_area_rows(batch).groupBy("wsa_agidf", "year").agg(F.sum("rate").alias("r")).persist()
        try:
            replaced, touched = _touched_years(self.spark, delta)
            sums = (
                self.store.read("area_sums", AREA_SUMS, YEAR)
                .join(touched, "year", "left_semi")
                .unionByName(delta)
                .groupBy("wsa_agidf", "year")
                .agg(F.sum("r").alias("r"))
            )
            county = (
                sums.join(self.links, "wsa_agidf")
                .groupBy("county", "year")
                .agg((zero_sum("r") / F.lit(1_000_000.0)).alias("cumgd"), F.min("state").alias("state"))
                .select("county", "year", "state", "cumgd")
            )
            self.store.commit(batch_id, {"area_sums": (sums, YEAR, replaced), "county_cu": (county, YEAR, replaced)})
            return True
        finally:
            delta.unpersist()


def run_supply_consumption_stream(stream: DataFrame, target: SupplyConsumption, checkpoint: str):
    """Deduplicate arriving volume records by id and apply each micro-batch."""
    target.store.claim(checkpoint)
    # Repeated ids are found by a shuffle of whole rows, so only the columns in use take part.
    used = stream.select("record_id", "wsa_agidf", "facility_id", "year", "month", "ps_cu_m3_mtot")
    deduped = used.dropDuplicates(["record_id"])
    query = (
        deduped.writeStream.foreachBatch(lambda df, bid: target.apply(df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


class SupplyWithdrawal:
    """County-year withdrawals over the current version of each system-year;
    tables partitioned by year."""

    def __init__(self, spark: SparkSession, root: str, crosswalk: DataFrame):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.crosswalk = crosswalk

    def result(self) -> DataFrame:
        return self.store.read("county_wd", COUNTY_WD, YEAR)

    def apply(self, batch: DataFrame, batch_id: int) -> bool:
        if self.store.is_applied(batch_id):
            return False
        rows = batch.select("sys_id", "year", "pop", "est_per_capita", "loaded_at").persist()
        try:
            replaced, touched = _touched_years(self.spark, rows)
            previous = self.store.read("latest", LATEST, YEAR).join(touched, "year", "left_semi")
            latest = latest_system_years(previous.unionByName(rows)).drop("n_versions")
            county = county_supply_withdrawal_corrected(latest, self.crosswalk).select("state", "county", "year", "wdgpd")
            self.store.commit(batch_id, {"latest": (latest, YEAR, replaced), "county_wd": (county, YEAR, replaced)})
            return True
        finally:
            rows.unpersist()
