"""Packing documents into training sequences with the documents most like them."""

from __future__ import annotations

import math
import zlib
from bisect import bisect
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroroll.llm.tables import small_batches
from hydroroll.llm.words import ManyWordTokens, strings, word_bpe
from hydroroll.session import arrow_batches_of
from hydroroll.sources.tables import stored

END = 2
PIECES = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
)


class Bm25Index:
    """An inverted index over documents as arrays of token ids, scored by BM25.

    A query consists of all terms of the seed. Terms of a single document
    lead nowhere and have no postings. Those that over a quarter of the
    documents hold have a row with a score for every document instead, which
    is added up faster and takes a few times the room of postings at most.
    """

    def __init__(self, documents: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        lengths = np.fromiter(map(len, documents), np.int64, len(documents))
        cells = np.concatenate([*documents, np.zeros(0, np.uint32)]).astype(np.int64)
        cells *= max(1, len(documents))
        cells += np.repeat(np.arange(len(documents), dtype=np.int32), lengths)
        cells.sort()
        starts = np.flatnonzero(np.diff(cells, prepend=-1)).astype(np.int32)
        times = np.diff(starts, append=np.int32(len(cells)))
        cells = cells[starts]
        terms = (cells // max(1, len(documents))).astype(np.int32)
        cells %= max(1, len(documents))
        frequency = np.bincount(terms)
        shared = frequency[terms] > 1
        terms, self.owners, times = terms[shared], cells[shared].astype(np.int32), times[shared]
        held = self.owners * np.int64(len(frequency)) + terms
        held.sort()
        self.terms = (held % max(1, len(frequency))).astype(np.int32)
        self.terms_from = np.concatenate([[0], np.cumsum(np.bincount(self.owners, minlength=len(documents)))])
        norm = (k1 * (1 - b + b * lengths / max(1.0, lengths.mean() if len(lengths) else 1.0))).astype(np.float32)
        rarity = np.log1p((len(documents) - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
        scores = rarity[terms] * times.astype(np.float32) * np.float32(k1 + 1) / (times + norm[self.owners]).astype(np.float32)
        common = frequency > max(1, len(documents) / 4)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        in_row = common[terms]
        self.rows = np.zeros((np.count_nonzero(common), len(documents)))
        self.rows[self.row[terms[in_row]], self.owners[in_row]] = scores[in_row]
        # Wide numbers, as numpy would make them anew for every search.
        self.owners, self.scores = self.owners[~in_row].astype(np.int64), scores[~in_row].astype(np.float64)
        self.first = np.searchsorted(terms[~in_row], np.arange(len(frequency) + 1))
        self.open = np.arange(len(documents))
        self.room = np.empty(len(self.owners), np.int64), np.empty(len(self.owners))

    def drop_used(self, unused: np.ndarray) -> None:
        """Forget the scores of documents that are used up, so that later searches don't pass over them."""
        kept = unused[self.open] > 0
        self.open, self.rows = self.open[kept], self.rows.compress(kept, axis=1)
        in_use = kept[self.owners]
        self.first = np.concatenate([[0], np.cumsum(in_use)])[self.first]
        self.owners, self.scores = (np.cumsum(kept) - 1)[self.owners[in_use]], self.scores[in_use]

    def related(self, document: int, unused: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` best unused documents that share a term with ``document``, in their own order, and their scores."""
        terms = self.terms[slice(*self.terms_from[document : document + 2])]
        rows = self.row[terms]
        rare, rows = terms[rows < 0], rows[rows >= 0].tolist()
        starts, ends = self.first[rare], self.first[rare + 1]
        postings, n = [*map(slice, starts.tolist(), ends.tolist())], (ends - starts).sum()
        owners, parts = (np.concatenate([x[p] for p in postings] or [x[:0]], out=room[:n]) for x, room in zip((self.owners, self.scores), self.room))
        if not rows and len(owners) * 8 < len(self.open):  # few of the documents: the others aren't looked at
            found, place = np.unique(owners, return_inverse=True)
            scores = np.bincount(place, parts, len(found))
        else:
            scores = np.bincount(owners, parts, len(self.open)).astype(np.float64)
            for row in rows:
                scores += self.rows[row]
            found = np.flatnonzero(scores)
            scores = scores[found]
        found = self.open[found]
        open_ = (scores > 0) & (unused[found] > 0) & (found != document)
        found, scores = found[open_], scores[open_]
        if len(found) > most:
            best = np.sort(np.argpartition(-scores, most)[:most])
            found, scores = found[best], scores[best]
        return found, scores

    def neighbours(self, document: int, unused: np.ndarray, most: int) -> np.ndarray:
        """The documents of ``related``, best first."""
        return np.fromiter(best_first(*self.related(document, unused, most)), np.int64)


def best_first(found: np.ndarray, scores: np.ndarray, at_once: int = 32) -> Iterator[int]:
    """``found`` by falling score, sorted as they are asked for: a few fill a sequence as a rule."""
    while len(found):
        least = np.partition(scores, -at_once)[-at_once] if len(found) > at_once else 0
        now = scores >= least
        yield from found[now][np.argsort(-scores[now], kind="stable")].tolist()
        found, scores, at_once = found[~now], scores[~now], at_once * 8


def pack(documents: list[np.ndarray], copies: list[int], room: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold each of ``documents`` as often as ``copies`` says.

    Every sequence has ``room`` ids but the last. The first unused document
    seeds a sequence, and its best unused neighbours fill it; without any,
    the next unused document does. A document that doesn't fit is cut, and
    what is left of it seeds the next sequence. A document is indexed once and
    is no neighbour of itself, so that its copies go to different sequences
    as long as there are others to take.
    """
    index = Bm25Index([d[:-1] for d in documents])  # all share the end id
    unused = np.array(copies, np.int64)

    def neighbours(document: int) -> Iterator[int]:
        """Searched when the first one is asked for; a sequence has no room for more than ``room``."""
        yield from best_first(*index.related(document, unused, room))

    line = chain.from_iterable(repeat(range(len(documents)), max(copies, default=0)))
    sequence: list[tuple[int, int, int]] = []
    free, near, left = room, iter(()), len(documents)
    while True:
        document = next((d for d in near if unused[d]), None)
        if document is None:
            document = next((d for d in line if unused[d]), None)
            if document is None:
                break
            near = neighbours(document)
        unused[document] -= 1
        left -= not unused[document]
        if left < len(index.open) * 3 // 4:
            index.drop_used(unused)
        start, size = 0, len(documents[document])
        while start < size:
            piece = min(free, size - start)
            sequence.append((document, start, piece))
            start, free = start + piece, free - piece
            if not free:
                yield sequence
                sequence, free = [], room
                near = neighbours(document)
    if sequence:
        yield sequence


def halved(sequence: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """The pieces dealt to sequences whose lengths are powers of two, the longest first, so that none is padded."""
    left = sum(length for _, _, length in sequence)
    while left:
        free, part = 1 << (left.bit_length() - 1), []
        left -= free
        while free:
            document, start, length = sequence[0]
            piece = min(free, length)
            part.append((document, start, piece))
            free -= piece
            sequence = [(document, start + piece, length - piece), *sequence[1:]] if piece < length else sequence[1:]
        yield part


def to_bytes(ids: np.ndarray) -> bytes:
    """Token ids in two bytes each if they fit, else in four; the first byte says which."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


def even_batches(batches: Iterator[pa.RecordBatch], size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Batches of about ``size`` bytes: words that texts share are looked up once in each."""
    for batch in batches:
        yield from small_batches(iter([batch]), -(-batch.num_rows // max(1, round(batch.nbytes / size))))


def tokenised(docs: DataFrame, vocabulary: str | None) -> DataFrame:
    """(doc_id, ids) of ``docs``, without end ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_bpe(vocabulary, memory=ManyWordTokens)
        for batch in even_batches(batches):
            ids = [to_bytes(x) for x in tokens.tokens(strings(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def terms_of(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, term, times) of every distinct term of each document, in the order of both."""
    cells = np.concatenate([*documents, np.zeros(0, np.uint32)])
    width = int(cells.max(initial=0)) + 1
    number = np.uint32 if width * len(documents) < 1 << 32 else np.int64  # half as long, and sorted twice as fast
    cells = cells.astype(number)
    cells += np.repeat(np.arange(len(documents), dtype=number) * number(width), [len(d) for d in documents])
    cells.sort()
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])[: len(cells)])
    times = np.diff(starts, append=len(cells))
    return *np.divmod(cells[starts].astype(np.int64), width), times


def term_counts(tokens: DataFrame) -> tuple[np.ndarray, int]:
    """How many documents hold each term, and the number of all ids. As long as the vocabulary at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 0), np.int64)
        for batch in small_batches(batches):
            _, terms, times = terms_of([from_bytes(data) for data in batch.column(0).to_pylist()])
            counts = np.pad(counts, ((0, 0), (0, max(0, int(terms.max(initial=-1)) + 1 - counts.shape[1]))))
            counts += [np.bincount(terms, minlength=counts.shape[1]), np.bincount(terms, times, counts.shape[1]).astype(np.int64)]
        terms = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (terms, *counts[:, terms])], names=["term", "held", "times"])

    counts = tokens.select("ids").mapInArrow(run, "term long, held long, times long").groupBy("term").agg(F.sum("held"), F.sum("times"))
    rows = np.array([tuple(r) for r in counts.collect()], np.int64).reshape(-1, 3)
    held = np.zeros(rows[:, 0].max(initial=-1) + 1, np.int64)
    held[rows[:, 0]] = rows[:, 1]
    return held, int(rows[:, 2].sum())


def topics(documents: list[np.ndarray], rarity: np.ndarray) -> np.ndarray:
    """The three terms that tell most about each document, the best first, in one number."""
    owners, terms, times = terms_of(documents)
    found = np.zeros(len(documents), np.int64)
    # All terms are of one document, so its length changes little in their order.
    weights = rarity[terms] * times / (times + 1.2)
    for shift in (42, 21, 0):
        if not len(owners):
            break
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        best = np.repeat(np.maximum.reduceat(weights, starts), np.diff(starts, append=len(owners)))
        places = np.flatnonzero(weights == best)
        places = places[np.diff(owners[places], prepend=-1) > 0]  # the first of equal ones
        found[owners[places]] += terms[places] << shift
        owners, terms, weights = (np.delete(x, places) for x in (owners, terms, weights))
    return found


def with_topics(tokens: DataFrame, held: np.ndarray, n_documents: int, ends: list[tuple[int, int]]) -> DataFrame:
    """``tokens`` (doc_id, ids) with ``topic``, the three terms that tell most about a document, the best first, and ``task``.

    Those are the terms with the highest BM25 weight that other documents
    hold too. Documents that are alike share them, and so sort together.
    ``ends`` are the topics and doc_ids at which one task ends and the next begins.
    """
    rarity = np.where(held > 1, np.log1p((n_documents - held + 0.5) / (held + 0.5)), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = topics([from_bytes(data) for data in batch.column(1).to_pylist()], rarity)
            tasks = [bisect(ends, place) for place in zip(found.tolist(), batch.column(0).fill_null(0).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64()), pa.array(tasks, pa.int32())], names=["doc_id", "ids", "topic", "task"])

    return tokens.mapInArrow(run, "doc_id long, ids binary, topic long, task int")


def by_topic(tokens: DataFrame, held: np.ndarray, n_documents: int, tasks: int) -> DataFrame:
    """``tokens`` sorted by topic and doc_id over ``tasks`` tasks of about as many documents each.

    All documents are sorted. Only where a task ends is read off about a hundred
    documents a task; ``repartitionByRange`` would find every topic twice for that.
    """
    ends: list[tuple[int, int]] = []
    if tasks > 1:
        some = with_topics(tokens.sample(min(1.0, 100 * tasks / n_documents), seed=0), held, n_documents, ends)
        topic, doc_id = (c.fill_null(0).to_numpy() for c in some.select("topic", "doc_id").toArrow().columns)
        order = np.lexsort((doc_id, topic))[np.arange(1, tasks) * len(topic) // tasks] if len(topic) else []
        ends = [*zip(topic[order].tolist(), doc_id[order].tolist())]
    return with_topics(tokens, held, n_documents, ends).repartitionById(tasks, "task").sortWithinPartitions("topic", "doc_id", "ids")


def packed(docs: DataFrame, vocabulary: str | None = None, room: int = 4096, shard_ids: int = 4_000_000) -> DataFrame:
    """Sequences of ``room`` tokens from all of ``docs`` (doc_id, text), one row per piece of a document.

    A document is its token ids and the end id 2; a null text has only that.
    Documents are sorted by topic over all tasks, so that related ones meet
    wherever they were stored; a topic of many documents spans several tasks.
    Each task indexes its documents in shards of about ``shard_ids`` ids,
    which bounds its memory, and packs each shard. What doesn't fill a
    sequence at the end of a shard goes to sequences whose lengths are powers
    of two. Rows that share a doc_id are packed one by one,
    and equal ones in different sequences where that is possible.

    doc_id, start and length name the piece, doc_tokens the document's ids;
    ids_crc32 is of the piece's ids as unsigned 32-bit little-endian numbers;
    offset is its place in the sequence sequence_id.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 40
        doc_ids: list[int] = []
        documents: list[np.ndarray] = []
        copies: list[int] = []
        last, held = None, 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(PIECES))], schema=PIECES)

        def finish() -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows: list[tuple] = []
            for sequence in pack(documents, copies, room):
                full = sum(length for _, _, length in sequence) == room
                for part in [sequence] if full else halved(sequence):
                    offset = 0
                    for document, start, length in part:
                        ids = documents[document]
                        rows.append((doc_ids[document], start, length, zlib.crc32(ids[start : start + length].tobytes()), len(ids), number, offset))
                        offset += length
                    number += 1
                if len(rows) >= 8192:
                    yield batch_of(rows)
                    rows = []
            yield batch_of(rows)

        for batch in small_batches(batches):
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row == last:  # copies stand side by side
                    copies[-1] += 1
                    continue
                if held >= shard_ids:
                    yield from finish()
                    doc_ids, documents, copies, held = [], [], [], 0
                last = row
                doc_ids.append(row[0])
                documents.append(np.append(from_bytes(row[1]), np.uint32(END)))
                copies.append(1)
                held += len(documents[-1])
        yield from finish()

    with arrow_batches_of(docs.sparkSession, "8m"):
        tokens = stored(tokenised(docs, vocabulary), "token-ids")
    n_documents = tokens.count()
    term_held, n_ids = term_counts(tokens)
    # A third more tasks than full shards: tasks differ in size, and most should keep theirs in one shard.
    tasks = max(1, math.ceil((n_ids + n_documents) * 4 / 3 / shard_ids))
    return by_topic(tokens, term_held, n_documents, tasks).select("doc_id", "ids").mapInArrow(write, ", ".join(f"{n} long" for n in PIECES.names))
