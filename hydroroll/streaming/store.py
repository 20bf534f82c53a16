"""Versioned, partitioned tables that advance together, one commit per
applied batch.

Layout: ``root/<table>/v=<batch>-<attempt>/<partition columns>/part-*.parquet``
holds the partitions one attempt at a batch rewrote; ``root/_commits/<batch>.json``
maps every table partition to the version folder that holds its current
rows and is written last. Every attempt writes a new folder, so nothing is
ever overwritten or deleted; an attempt stopped before its commit leaves an
unused folder behind. A
batch therefore rewrites only the partitions it touches (a late cell of
2005 rewrites the 2005 partitions, nothing else), and a stop before the
commit leaves the previous state in force.

Reading a table is one Parquet scan of the version folders that still hold
a current partition, joined to the small map of current (version,
partition) pairs; the map is broadcast, so Spark prunes the files of
superseded partitions (dynamic partition pruning) instead of reading them.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hydroroll.sources import fs

VERSION = "v"


class VersionedStore:
    """Tables partitioned by a few key columns, versioned per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_dir(self) -> str:
        return os.path.join(self.root, "_commits")

    def last_committed(self) -> int | None:
        ids = [int(n.split(".")[0]) for n in fs.list_names(self.spark, self._commit_dir()) if n.endswith(".json")]
        return max(ids) if ids else None

    def _state(self) -> dict:
        last = self.last_committed()
        if last is None:
            return {}
        return json.loads(fs.read_text(self.spark, os.path.join(self._commit_dir(), f"{last}.json")))

    def is_applied(self, batch_id: int) -> bool:
        last = self.last_committed()
        return last is not None and batch_id <= last

    def claim(self, checkpoint: str) -> None:
        """Bind the store to the stream with this checkpoint folder.

        Batches are known by their number, and a new stream counts from 0
        again. Its first batches would be taken for applied ones, so a store
        that holds batches of another stream raises ``ValueError``.
        """
        record = os.path.join(self.root, "_stream")
        owner = fs.read_text(self.spark, record) if fs.exists(self.spark, record) else None
        begun = fs.exists(self.spark, os.path.join(checkpoint, "offsets"))
        if owner not in (None, checkpoint) or (self.last_committed() is not None and not begun):
            raise ValueError(f"{self.root} holds batches of another stream than {checkpoint}")
        if owner is None:
            fs.write_text(self.spark, record, checkpoint)

    def read(self, table: str, schema: StructType, partition_by: Sequence[str]) -> DataFrame:
        """The committed rows of ``table`` (empty before the first commit)."""
        entry = self._state().get(table)
        if not entry:
            return self.spark.createDataFrame([], schema)
        pschema = StructType([StructField(VERSION, StringType())] + [schema[c] for c in partition_by])
        current = self.spark.createDataFrame([tuple(row) for row in entry], pschema)
        data_fields = [f for f in schema.fields if f.name not in partition_by]
        full = StructType(data_fields + [StructField(VERSION, StringType())] + [schema[c] for c in partition_by])
        base = os.path.join(self.root, table)
        # Only the version folders that still hold a current partition are
        # listed, so reads do not grow with the number of past batches.
        versions = sorted({row[0] for row in entry})
        paths = [os.path.join(base, f"{VERSION}={v}") for v in versions if fs.exists(self.spark, os.path.join(base, f"{VERSION}={v}"))]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(full).option("basePath", base).parquet(*paths)
        return rows.join(F.broadcast(current), [VERSION, *partition_by]).select(*schema.fieldNames())

    def commit(self, batch_id: int, tables: dict[str, tuple[DataFrame, Sequence[str], list[tuple]]]) -> None:
        """Write the rewritten partitions of each table, then the commit record.

        ``tables`` maps a name to (rows of the rewritten partitions, partition
        columns, the partition values those rows replace). Every listed
        partition now points at this batch, even when it has no rows left.
        """
        state = self._state()
        version = f"{batch_id:08d}-{uuid.uuid4().hex[:12]}"
        for name, (df, partition_by, replaced) in tables.items():
            path = os.path.join(self.root, name, f"{VERSION}={version}")
            # One task per partition value writes that partition's file.
            df.repartition(*partition_by).write.partitionBy(*partition_by).parquet(path)
            entry = {tuple(row[1:]): row[0] for row in state.get(name, [])}
            for key in replaced:
                entry[tuple(key)] = version
            state[name] = sorted([v, *k] for k, v in entry.items())
        fs.write_text(self.spark, os.path.join(self._commit_dir(), f"{batch_id}.json"), json.dumps(state, sort_keys=True))
