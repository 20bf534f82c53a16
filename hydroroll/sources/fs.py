"""Small file-system helpers through Hadoop's FileSystem API, so they work
on any storage the cluster can write to (HDFS, object stores, local)."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; an existing file is an error.

    The text goes to a file of another name, which is then renamed: a stop
    on the way leaves no file under ``path``, and readers see all of it or none.
    """
    fs, p = _fs(spark, path)
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_{p.getName()}.{uuid.uuid4().hex}.part")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(part, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def stabilize_part_names(spark: SparkSession, path: str) -> None:
    """Rename the part files of a finished Spark write from
    ``part-00000-<job uuid>-c000.csv`` to ``part-00000.csv``, so that a
    rewrite of the same data gives files of the same names."""
    import re

    fs_, root = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    pattern = re.compile(r"^(part-\d+)-[0-9a-f-]{36}-c\d+(\..+)$")
    for status in fs_.listStatus(root):
        name = status.getPath().getName()
        m = pattern.match(name)
        if m:
            fs_.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(root, m.group(1) + m.group(2)))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes stored under ``path`` (0 when it does not exist)."""
    fs_, p = _fs(spark, path)
    if not fs_.exists(p):
        return 0
    return int(fs_.getContentSummary(p).getLength())


def publish(spark: SparkSession, staged: str, final: str) -> bool:
    """Move a finished output folder into place; False if ``final`` exists.

    A rename within one file system is atomic for a folder, so readers
    see either no output or a complete one.
    """
    fs_, src = _fs(spark, staged)
    jvm = spark.sparkContext._jvm
    dst = jvm.org.apache.hadoop.fs.Path(final)
    if fs_.exists(dst):
        return False
    fs_.mkdirs(dst.getParent())
    return bool(fs_.rename(src, dst))


def signature(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the data files under ``path``: equal as long as nobody changes them."""
    fs_, p = _fs(spark, path)
    found, files = [], fs_.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        name = f.getPath().getName()
        if not name.startswith(("_", ".")):
            found.append(f"{name} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder. For those only that the caller itself made earlier in the same run."""
    fs_, p = _fs(spark, path)
    fs_.delete(p, True)
