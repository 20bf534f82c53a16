"""Binary files that tasks write to and read from the shared folder."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def shared(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it. Takes URIs and plain paths."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def new_name(kind: str) -> str:
    """A name that no other attempt at the same task can have taken."""
    return f"{uuid.uuid4().hex}.{kind}"


def one_per_task(files: DataFrame) -> DataFrame:
    """Deals a short list of files out to as many tasks as there are files."""
    return files.repartition(max(1, files.count()))
