"""Spark session settings used by the jobs, and the shared work folder.

Settings that matter at scale:

* adaptive execution (coalesces small shuffle partitions, splits skewed
  join partitions, and turns joins into broadcast joins only after measuring
  the real size of the smaller side);
* ``spark.sql.shuffle.partitions`` sized from the input, so a partition
  stays well below executor memory;
* the work folder for checkpoints and intermediate tables comes from
  ``spark.checkpoint.dir``, a folder shared by every executor. It is only set
  here when the session has none (local runs and tests).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app: str = "hydroroll", cores: int | str = "*", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session for development and tests, with the UI switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in {**SCALE_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, with its scheme if it has one.

    A local session that names no folder gets a new temporary one. On a
    cluster that is an error: a machine-local folder is not visible to the
    other executors and does not survive the loss of one.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hydroroll-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


FACT_TABLES = ("watershed_rates", "supply_volumes", "system_years", "plant_years")


def shuffle_count(spark: SparkSession, folder: str, partition_bytes: int = 128 * 1024 * 1024) -> int:
    """Shuffle partitions for the fact tables of ``folder``.

    Compressed Parquet expands several times in memory, so there is one for
    every ``partition_bytes`` of *stored* input times an allowance of 4, and
    two for each core at least. Adaptive execution coalesces small partitions
    and splits skewed ones, so a generous start costs little.
    """
    from hydroroll.sources.fs import size_bytes
    from hydroroll.sources.tables import table_path

    stored = sum(size_bytes(spark, table_path(folder, t)) for t in FACT_TABLES)
    return max(spark.sparkContext.defaultParallelism * 2, -(-stored * 4 // partition_bytes))


@contextmanager
def sized_shuffles(spark: SparkSession, folder: str) -> Iterator[None]:
    """`shuffle_count` partitions for what runs inside; the session's own setting returns afterwards."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(shuffle_count(spark, folder)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def arrow_batches_of(spark: SparkSession, size: str) -> Iterator[None]:
    """Python tasks that run inside get their rows in batches of about ``size``, however long the rows are."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)
