"""Near-duplicate embeddings by an exact metric range join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroroll.llm.groups import LocalGroups, component_ids, pair_cells
from hydroroll.sources.tables import stored

#: Allowance for rounding when the triangle inequality rules a cell out.
SLACK = 1e-9


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, only finite components, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of length one in double precision, filled up with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_of(vectors: np.ndarray, pivots: np.ndarray, gaps: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and the cells (rows, pivots) to which it must be copied.

    A vector lives with its nearest pivot p. If a vector within the radius r
    lives with another pivot q, the triangle inequality gives
    angle(x, q) <= angle(x, p) + 2 r, and the straight line between the two
    crosses the plane midway between p and q, so that x lies within the
    chord of r from that plane. Copies go to lower-numbered cells only, as a
    pair has to meet once.
    """
    near = np.clip(vectors @ pivots.T, -1, 1)
    home = near.argmax(axis=1)
    best = near[np.arange(len(near)), home][:, None]
    within = np.arccos(near) <= np.arccos(best) + 2 * np.arccos(cosine) + SLACK
    within &= best - near <= np.sqrt(2 - 2 * cosine) * gaps[home] + SLACK
    return home, within & (np.arange(len(pivots))[None, :] < home[:, None])


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, cell_rows: int = 4096, most_pivots: int = 256) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked if they have the same label, which isn't null, the
    same number of components and at least the given cosine. Vectors that
    are null, zero or hold null or non-finite components link with nothing.
    n_links counts linked rows, component_id is the lowest vec_id that links
    reach, and kept marks the row with that id.

    Equal vectors are joined once, with their number. ``most_pivots`` bounds
    the pivots held in every task; cells with more than ``cell_rows`` rows are
    shared out in blocks, so the result doesn't depend on either.
    """
    rows = vectors.select("vec_id", "embedding", "label", (usable("embedding") & F.col("label").isNotNull()).alias("ok"))
    # Two chained hashes stand for the vector: 128 bits.
    rows = rows.withColumn("one", F.xxhash64("label", "embedding")).withColumn("two", F.xxhash64("embedding", F.lit(1), "one"))
    classes = rows.where("ok").groupBy("one", "two").agg(F.min("vec_id").alias("node"), F.count("*").alias("times"), F.first("embedding").alias("embedding"), F.first(F.col("label").cast("string")).alias("label"))
    classes = stored(classes, "distinct-vectors")
    n, width = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    chosen = classes.orderBy(F.xxhash64("node"), "node").limit(max(1, min(most_pivots, n // cell_rows))).select("embedding").toPandas()["embedding"]
    pivots = unit_rows(chosen, width or 1)
    gaps = np.linalg.norm(pivots[:, None, :] - pivots[None, :, :], axis=2)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                home, copies = cells_of(unit_rows(batch["embedding"], width), pivots, gaps, cosine)
                row, cell = np.nonzero(copies)
                own = batch.assign(cell=home, home=True)
                yield pd.concat([own, batch.iloc[row].assign(cell=cell, home=False)])

    celled = classes.select("node", "times", "label", "embedding").mapInPandas(deal, "node long, times long, label string, embedding array<double>, cell int, home boolean")
    celled = celled.select("node", "times", "embedding", "home", F.struct("label", F.size("embedding").alias("size"), "cell").alias("key"))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        """Number of linked rows, and the lowest linked class, for each class of a cell."""
        cell = cell.sort_values(["side", "node"])
        points, times, home = unit_rows(cell["embedding"], len(cell["embedding"].iloc[0])), cell["times"].to_numpy(), cell["home"].to_numpy()
        split = int((cell["side"] == 0).sum())
        within = cell["cell_i"].iloc[0] == cell["cell_j"].iloc[0]
        groups, links = LocalGroups(len(points)), np.zeros(len(points), np.int64)
        for start in range(0, split, 512):
            i = np.arange(start, min(start + 512, split))
            j = np.arange(start if within else split, len(points))
            near = (points[i] @ points[j].T >= cosine) & (home[i][:, None] | home[j][None, :])
            if within:
                near &= j[None, :] > i[:, None]
            links[i] += near @ times[j]
            links[j] += times[i] @ near
            for row in np.flatnonzero(near.any(axis=1)):
                groups.link(i[row], j[near[row]])
        found, nodes = np.flatnonzero(links), cell["node"].to_numpy()
        return pd.DataFrame({"a": nodes[found], "b": nodes[groups.label[found]], "links": links[found]})

    links = pair_cells(celled, "key", F.col("node"), cell_rows).groupBy("key", "cell_i", "cell_j").applyInPandas(link, "a long, b long, links long")
    links = stored(links, "vector-links")
    found = component_ids(classes.select("node", F.col("node").alias("first")), links).join(links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node"), "node", "left")
    found = stored(classes.select("one", "two", "node", "times").join(found, "node"), "vector-classes")
    linked = F.coalesce(F.col("times") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id", *(F.when(F.col("ok"), F.col(c)).alias(c) for c in ("one", "two")))
        .join(found, ["one", "two"], "left")
        .select("vec_id", linked.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
    )
