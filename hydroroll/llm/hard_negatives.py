"""Hard negatives for contrastive training, found by angles to reference directions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydroroll.llm.files import shared
from hydroroll.sources.tables import stored

#: Allowance for rounding in bounds, as a part of the product of two norms.
SLACK = 1e-9
#: Products up to this size are exact in double precision.
EXACT = 2.0**52


class Points:
    """Integer vectors with their norms and angles to the references."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, width: int):
        column = batch.column("point").combine_chunks() if isinstance(batch, pa.Table) else batch.column("point")
        lengths = np.diff(column.offsets.to_numpy())
        self.points = np.zeros((len(lengths), width), np.int64)  # shorter vectors end in zeros
        self.points[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
        self.ids, self.labels, self.norms = (batch.column(c).to_numpy() for c in ("vec_id", "label", "norm"))
        angles = batch.column("angles")
        angles = (angles.combine_chunks() if isinstance(batch, pa.Table) else angles).flatten().to_numpy().reshape(len(lengths), -1)
        self.cosines, self.sines = np.cos(angles).T.copy(), np.sin(angles).T.copy()
        self.exact = self.points.astype(np.float64)

    def bounds(self, rows: np.ndarray | slice, other: Points, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each of ``rows`` with ``row`` of ``other``.

        The angle between two vectors is at least the difference of their
        angles to any reference, and at most the sum.
        """
        even, odd = self.cosines[:, rows] * other.cosines[:, row, None], self.sines[:, rows] * other.sines[:, row, None]
        scale = self.norms[rows] * other.norms[row]
        slack = np.where(scale < EXACT, scale * SLACK + 1e-3, np.inf)  # larger scores may wrap around
        return (even - odd).max(axis=0) * scale - slack, (even + odd).min(axis=0) * scale + slack

    def scores(self, rows: np.ndarray, other: Points, row: int) -> np.ndarray:
        """Inner products as 64-bit integers."""
        if self.norms.max(initial=0) * other.norms[row] < EXACT:
            return (self.exact[rows] @ other.exact[row]).astype(np.int64)
        return self.points[rows] @ other.points[row]


def first_rows(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """The places of the ``most`` highest scores, ties by id."""
    rows = np.arange(len(scores))
    if len(scores) > most:
        rows = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return rows[np.lexsort((ids[rows], -scores[rows]))][:most]


def with_angles(vectors: DataFrame, references: int, sample: int) -> DataFrame:
    """(vec_id, label, point, norm, angles) of usable ``vectors``: 256 times each component, rounded down.

    The references are vectors of a sample that lie far from each other. They
    set how many scores the angles save, never the result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))

    def rounded(vector) -> np.ndarray:
        return np.clip(np.floor(256 * np.asarray(vector, np.float64)), -(2.0**62), 2.0**62)

    seen = [rounded(r[0]) for r in usable.select("embedding").limit(sample).collect()]
    width = max(map(len, seen), default=1)
    directions = np.zeros((len(seen), width))
    for row, vector in zip(directions, seen, strict=True):
        row[: len(vector)] = vector
    directions = directions[np.abs(directions).max(axis=1, initial=0) > 0]
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    chosen = np.eye(1, width)
    if len(directions):
        chosen = directions[:1]
        while len(chosen) < min(references, len(directions)):
            chosen = np.vstack([chosen, directions[(directions @ chosen.T).max(axis=1).argmin()]])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [rounded(v) for v in batch.column(2).to_numpy(zero_copy_only=False)]
            norms = np.array([np.linalg.norm(p) for p in points])
            angles = []
            for point, norm in zip(points, norms, strict=True):
                shared_width = min(width, len(point))
                near = chosen[:, :shared_width] @ point[:shared_width] / (norm or 1)
                angles.append(np.arccos(np.clip(near, -1, 1)))
            columns = [batch.column(0), batch.column(1), pa.array([p.astype(np.int64) for p in points], pa.list_(pa.int64())), pa.array(norms, pa.float64()), pa.array(angles, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "point", "norm", "angles"])

    return usable.mapInArrow(measure, "vec_id long, label long, point array<long>, norm double, angles array<double>")


def against_anchors(
    points: DataFrame, anchors: DataFrame, width: int, find: Callable[[Points, Points, int, dict], Iterator[tuple]], schema: str, block_bytes: int = 1 << 24
) -> DataFrame:
    """What ``find(block, anchors, anchor, row)`` returns for every anchor and block of points.

    A task holds a block of its points, and reads the stored anchors from the
    shared folder in parts of as many bytes, so that memory doesn't grow with either.
    """
    folder = anchors.inputFiles()[0].rpartition("/")[0] if not anchors.isEmpty() else None
    rows = max(1, block_bytes // (8 * width))
    names = [c.strip().split()[0] for c in schema.split(",")]

    def search(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Points(pa.Table.from_batches(held), width)
        files, path = shared(folder)
        for batch in ds.dataset(path, filesystem=files, format="parquet").to_batches(batch_size=rows):
            part = Points(batch, width)
            extra = batch.drop_columns(["point", "angles"]).to_pylist()
            found = [f for i in range(len(part.ids)) for f in find(block, part, i, extra[i])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(names))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                held.append(batch.slice(start, rows))
                n += held[-1].num_rows
                if n >= rows:
                    yield from search(held)
                    held, n = [], 0
        if n and folder:
            yield from search(held)

    return points.mapInArrow(run, schema)


def ranked(found: DataFrame, keys: list[str], score: str, vec_id: str, most: int) -> DataFrame:
    """The ``most`` highest scores of each key with their ``rank``; an id counts once."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.dropDuplicates([*keys, vec_id]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90, references: int = 8, sample: int = 1024
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, embedding, label).

    A score is the inner product of two vectors whose components are 256 times
    the given ones, rounded down. An anchor's positives are the ``positives``
    highest-scoring other rows of its label. Its negatives for a positive are
    the ``negatives`` highest-scoring rows of other labels that score between
    ``lowest`` and ``highest`` per cent of the positive. Ties go to the smaller
    vec_id.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part. Repeated rows count once. Shorter vectors end in
    zeros. Scores beyond 64 bits wrap around.

    Each vector's angles to a few references are stored once. They bound its
    score with any anchor, and only rows whose bounds reach into a window that
    is asked for are scored. Every block of vectors meets all anchors in one
    task and passes on its best rows only.
    """
    points = stored(with_angles(vectors, references, sample), "vector-angles")
    width = points.agg(F.max(F.size("point"))).first()[0] or 1
    anchors = stored(points.where(is_anchor).dropDuplicates(["vec_id"]), "anchors")

    def same_label(block: Points, part: Points, row: int, _: dict) -> Iterator[tuple]:
        fits = np.flatnonzero((block.labels == part.labels[row]) & (block.ids != part.ids[row]))
        if len(fits) > positives:
            low, high = block.bounds(fits, part, row)
            fits = fits[high >= np.partition(low, -positives)[-positives]]  # as many rows are sure to score this
        scores = block.scores(fits, part, row)
        for i in first_rows(scores, block.ids[fits], positives):
            yield part.ids[row], block.ids[fits[i]], scores[i]

    found = against_anchors(points, anchors, width, same_label, "anchor_id long, positive_id long, positive_score long")
    found = stored(ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    wanted = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("wanted"))
    anchors = stored(anchors.join(wanted, "vec_id"), "anchor-windows")

    def other_labels(block: Points, part: Points, row: int, anchor: dict) -> Iterator[tuple]:
        low, high = block.bounds(slice(None), part, row)
        windows = [(w["positive_id"], w["positive_score"]) for w in anchor["wanted"] if w["positive_score"] >= 0]  # none lies between bounds of a negative one
        near = np.zeros(len(low), bool)
        for _, score in windows:
            near |= (100 * high >= lowest * score) & (100 * low <= highest * score)
        fits = np.flatnonzero(near & (block.labels != part.labels[row]))
        scores = block.scores(fits, part, row)
        for positive, score in windows:
            # In whole numbers, and without products that could overflow.
            within = np.flatnonzero((scores >= -(-lowest * score // 100)) & (scores <= highest * score // 100))
            for i in within[first_rows(scores[within], block.ids[fits[within]], negatives)]:
                yield part.ids[row], positive, score, block.ids[fits[i]], scores[i]

    found = against_anchors(points, anchors, width, other_labels, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
