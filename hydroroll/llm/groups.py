"""Linked rows: pairs of rows in bounded blocks, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroroll.sources.tables import stored


def pair_cells(rows: DataFrame, key: str, unique: Column, size: int) -> DataFrame:
    """Copies rows to cells in which any two rows of one key meet exactly once.

    The rows of a key are dealt into chunks of about ``size`` rows. Cell
    (i, j) holds chunk i as ``side`` 0 and chunk j as ``side`` 1; the pairs
    within chunk i meet in cell (i, i), where all rows are on side 0. So a
    hot key is shared out among many tasks of bounded size. Keys of one row
    are left out: they have no pair. ``unique`` spreads the rows evenly.
    """
    counts = stored(rows.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1"), "key-counts")
    chunks = F.ceil(F.col("_n") / size).cast("int")
    dealt = rows.join(counts, key).withColumn("_chunks", chunks).withColumn("_chunk", F.pmod(F.xxhash64(unique), "_chunks").cast("int"))
    return (
        dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
        .withColumn("cell_i", F.least("_chunk", "_other"))
        .withColumn("cell_j", F.greatest("_chunk", "_other"))
        .withColumn("side", (F.col("_chunk") > F.col("_other")).cast("int"))
        .drop("_n", "_chunks", "_chunk", "_other")
    )


class LocalGroups:
    """Groups of linked rows within one block; a group goes by its lowest row."""

    def __init__(self, rows: int):
        self.label = np.arange(rows)

    def link(self, row: int, others: np.ndarray) -> None:
        found = np.unique(np.append(self.label[others], self.label[row]))
        if len(found) > 1:
            self.label[np.isin(self.label, found[1:])] = found[0]


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); connected nodes share a root.

    Local contraction: every node hooks onto the lowest-ranked of itself and
    its neighbours, and the links are redrawn between the nodes that remain.
    The ranks are drawn anew in each round, so that a constant share of the
    nodes goes each time, chains included. Only sums and minima are grouped
    by node, so that a node with very many links needs no large task.
    """
    links = links.where("a <> b").select("a", "b")
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():

        def ranked(node: str, seed: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(F.lit(seed), F.col(node)).alias("rank"), F.col(node).alias("node"))

        hooks = links.groupBy("a").agg(F.min(ranked("b")).alias("low")).select(F.col("a").alias("node"), F.least("low", ranked("a"))["node"].alias("root"))
        hooks = stored(hooks, "hooks")
        rounds.append(hooks)
        links = links.join(hooks.toDF("a", "ra"), "a").join(hooks.toDF("b", "rb"), "b").where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
        links = stored(links.distinct(), "links")
    if not rounds:
        return links.toDF("node", "root")
    found = rounds[0]
    for hooks in rounds[1:]:
        found = found.join(hooks.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found


def component_ids(members: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) for ``members`` (node, first): the lowest ``first`` that links reach."""
    rooted = members.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return stored(rooted.join(lowest, "root").select("node", "component"), "components")
