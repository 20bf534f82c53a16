"""Outputs that are published again and again in one place.

Every edition is written to a folder of its own. A small file then names it
as the current one; that file appears whole or not at all. So a stop at any
step leaves the last complete edition readable, and readers never see parts of
two editions.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from hydroroll.sources import fs

MARK = "edition-"


class Editions:
    """The editions in the folder ``root``. One writer at a time publishes there."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.made: list[str] = []

    def _last(self) -> str | None:
        return max((n for n in fs.list_names(self.spark, self.root) if n.startswith(MARK)), default=None)

    def current(self) -> str | None:
        """The folder of the current edition, None before the first."""
        last = self._last()
        return os.path.join(self.root, fs.read_text(self.spark, os.path.join(self.root, last))) if last else None

    def publish(self, write: Callable[[str], None]) -> str:
        """Make what ``write`` puts into a new folder the current edition, and return that folder.

        Earlier editions that this object published itself are then removed.
        Those of other runs stay until their owner removes them: readers may
        still have them open.
        """
        name, last = f"data-{uuid.uuid4().hex}", self._last()
        folder = os.path.join(self.root, name)
        write(folder)
        number = int(last[len(MARK) :]) + 1 if last else 1
        # Two writers at once would want the same number; the second gets an error.
        fs.write_text(self.spark, os.path.join(self.root, f"{MARK}{number:09d}"), name)
        for old in self.made:
            fs.remove_own(self.spark, old)
        self.made = [folder]
        return folder
