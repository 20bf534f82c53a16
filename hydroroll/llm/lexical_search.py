"""Documents ranked for each query text, searched with trees over both."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroroll.llm.tables import small_batches
from hydroroll.sources.tables import stored

#: Small letters, digits and all bytes of other scripts stay; the rest of ASCII parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Sums up to this size are exact in double precision.
EXACT = 2**53


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(TERM_BYTES).split()


class Node:
    """Rows over sparse coordinates, with the highest value in each. ``rows`` are kept in leaves only."""

    def __init__(self, terms: np.ndarray, top: np.ndarray, first: int, last: int, parts: tuple[Node, ...] = (), rows: np.ndarray | None = None):
        self.terms, self.top, self.first, self.last, self.parts, self.rows = terms, top, first, last, parts, rows


def tree(terms: np.ndarray, values: np.ndarray, lengths: np.ndarray, leaf: int, branches: int = 8) -> Node:
    """A hierarchy over rows that follow each other; row i has ``lengths[i]`` terms with a value each."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    nodes = []
    for first in range(0, len(lengths), leaf):
        last = min(first + leaf, len(lengths))
        own = slice(ends[first], ends[last])
        found, place = np.unique(terms[own], return_inverse=True)
        rows = np.zeros((last - first, len(found)), values.dtype)
        rows[np.repeat(np.arange(last - first), lengths[first:last]), place] = values[own]
        nodes.append(Node(found, rows.max(axis=0, initial=0), first, last, rows=rows))
    while len(nodes) > 1:
        nodes = [joined(nodes[i : i + branches]) for i in range(0, len(nodes), branches)]
    return nodes[0]


def joined(parts: list[Node]) -> Node:
    terms, place = np.unique(np.concatenate([p.terms for p in parts]), return_inverse=True)
    top = np.zeros(len(terms), parts[0].top.dtype)
    np.maximum.at(top, place, np.concatenate([p.top for p in parts]))
    return Node(terms, top, parts[0].first, parts[-1].last, tuple(parts))


class Best:
    """The ``most`` best documents found so far for each item."""

    def __init__(self, items: Node, most: int):
        self.items, self.most = items, most
        self.scores = np.zeros((items.last, most), np.int64)
        self.ids = np.full((items.last, most), np.iinfo(np.int64).max)

    def search(self, items: Node, documents: Node, ids: np.ndarray) -> None:
        """Take in what ``documents`` hold for ``items``.

        No document of a node scores more than the sum of the products of both
        nodes' highest values. If that is less than the weakest last score of
        the items, none of them can have a place.
        """
        place = np.searchsorted(items.terms, documents.terms)
        place[place == len(items.terms)] = 0
        common = np.flatnonzero(items.terms[place] == documents.terms) if len(items.terms) else place[:0]
        place = place[common]
        bound = items.top[place] @ documents.top[common]
        if bound <= 0 or bound < self.scores[items.first : items.last, -1].min():
            return
        if documents.parts and (not items.parts or documents.last - documents.first > items.last - items.first):
            for part in documents.parts:
                self.search(items, part, ids)
        elif items.parts:
            for part in items.parts:
                self.search(part, documents, ids)
        else:
            scores = (items.rows[:, place] @ documents.rows[:, common].T).astype(np.int64)
            own = slice(items.first, items.last)
            scores = np.hstack([self.scores[own], scores])
            found = np.hstack([self.ids[own], np.tile(ids[documents.first : documents.last], (len(scores), 1))])
            order = np.lexsort((found, -scores), axis=1)[:, : self.most]
            self.scores[own], self.ids[own] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)


def counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, times): all terms of each text, and how often it has each numbered one."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in small_batches(batches):
            sizes, terms, times = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = terms_of(text)
                found = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                own, n = np.unique(found[found >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(own)
                times.append(n)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_terms", "terms", "times"])

    return docs.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, times array<long>")


def by_likeness(terms: np.ndarray, lengths: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """An order of rows in which those with the same rarest and the same commonest term stand together."""
    keys = np.zeros((2, len(lengths)), np.int64)
    full = np.flatnonzero(lengths)
    starts = (np.cumsum(lengths) - lengths)[full]
    if len(full):
        rank = np.argsort(np.argsort(rarity, kind="stable"), kind="stable")[terms]
        keys[:, full] = np.maximum.reduceat(rank, starts), np.minimum.reduceat(rank, starts)
    return np.lexsort(keys)


def reordered(order: np.ndarray, lengths: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """``lengths`` and the ``columns`` of their cells with the rows in another order."""
    starts, new = np.cumsum(lengths) - lengths, lengths[order]
    at = np.repeat(starts[order] - np.cumsum(new) + new, new) + np.arange(new.sum())
    return new, *(c[at] for c in columns)


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 20, characters: int = 1 << 20, rows: int = 4096) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` highest-scoring of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; A-Z count as small letters. A term's weight falls with the
    number of documents that hold it, its part of a score levels off with its
    occurrences, and long documents count for less. All is in whole numbers,
    so that scores are the same on every run. Equal scores go by doc_id, and
    documents that share no term with an item aren't returned.

    Null and empty texts have no terms. Documents without an id take no part,
    rows that share one count as documents of their own, and repeated rows of
    ``items`` as one item.

    Items are searched in blocks of about ``characters``, each against all
    documents; a block is held by every task. A task searches its documents
    ``rows`` at a time and passes on the best of each item only.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // characters)
    found = docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        found = found.union(ranked_block(docs, own["item_id"].tolist(), own["text"].tolist(), items.schema["item_id"], most, rows))
    return found


def ranked_block(docs: DataFrame, item_ids: list, texts: list[str], id_field, most: int, rows: int) -> DataFrame:
    """`ranked_documents` for a few items."""
    numbers: dict[bytes, int] = {}
    words = [[numbers.setdefault(w, len(numbers)) for w in terms_of(t.encode())] for t in texts]
    table = stored(counted(docs, numbers), "term-counts")
    n_documents, n_terms = table.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(numbers), np.int64)
    for term, n in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # as many as the items have
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    cells = [np.unique(np.array(w, np.int64), return_counts=True) for w in words]
    lengths = np.array([len(terms) for terms, _ in cells], np.int64)
    terms, times = (np.concatenate([c[i] for c in cells] or [np.zeros(0, np.int64)]) for i in (0, 1))
    order = by_likeness(terms, lengths, weights)
    lengths, terms, times = reordered(order, lengths, terms, times)
    values = times * weights[terms]
    # A document's part of a term is below a million.
    kind = np.float64 if max(map(len, words), default=0) * int(weights.max(initial=0)) * 10**6 < EXACT else np.int64
    shared_items = docs.sparkSession.sparkContext.broadcast((terms, values.astype(kind), lengths, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, values, lengths, weights = shared_items.value
        if not len(lengths):
            return
        best = Best(tree(terms, values, lengths, 16), most)
        for batch in small_batches(batches, rows):
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            own = np.diff(batch.column(2).offsets.to_numpy())
            found, times = (batch.column(i).flatten().to_numpy() for i in (2, 3))
            order = by_likeness(found, own, weights)
            sizes, ids = sizes[order], ids[order]
            own, found, times = reordered(order, own, found, times)
            length = 75 + 25 * sizes * n_documents // max(1, n_terms)
            part = 10**9 * times // (1000 * times + 12 * np.repeat(length, own))
            best.search(best.items, tree(found, part.astype(kind), own, 32), ids)
        item, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (item, best.ids[item, place], best.scores[item, place])], names=["item", "doc_id", "score"])

    found = table.where("size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= most)
    named = docs.sparkSession.createDataFrame([(i, item_ids[row]) for i, row in enumerate(order.tolist())], f"item long, item_id {id_field.dataType.simpleString()}")
    return best.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")
