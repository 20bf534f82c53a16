"""SimHash fingerprints of whole texts, and groups of documents with near ones."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hydroroll.llm.groups import LocalGroups, component_ids, pair_cells
from hydroroll.llm.tables import measured
from hydroroll.session import arrow_batches_of
from hydroroll.sources.tables import stored

BITS = 64
FULL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)
#: Hashes whose bits are counted at once.
HASHES = 1 << 16


def fingerprint(text: str | None, words_each: int = 3) -> int:
    """The SimHash of a text as an unsigned number.

    A-Z is lower-cased and ASCII white space parts the words. Every run of
    ``words_each`` words is hashed with XXH64 (seed 42), repeats included; a
    shorter text is hashed as one run. A bit is set if more than half of the
    hashes have it. Null and texts without words give 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # on bytes, both steps know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[words_each - 1 :].tolist() or [len(joined)]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), HASHES):
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at : at + HASHES], ends[at : at + HASHES])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def bit_planes(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits by fingerprint, and the same bits stored by position: 64 fingerprints to a word."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    lanes = np.zeros((BITS, -(-len(prints) // 64) * 64), np.uint8)
    lanes[:, : len(prints)] = bits.T
    return bits, np.packbits(lanes, axis=1, bitorder="little").view("<u8")


def near_rows(prints: np.ndarray, others: np.ndarray | None, radius: int, found: Callable[[int, np.ndarray], None], block: int = 256) -> None:
    """Call ``found(i, js)`` for prints[i] and the others[js] within ``radius`` bits.

    Without ``others``, the fingerprints are compared among themselves, each
    pair once. The distances of a block of fingerprints to all others are
    counted together, a plane at a time: carry-save counters hold one bit of
    64 distances in each word, and start so that they overflow when a
    distance exceeds the radius. Rows and words whose distances all have are
    dropped, and the block ends when none is left.
    """
    bits, planes = bit_planes(prints)
    targets, width = (len(prints), planes) if others is None else (len(others), bit_planes(others)[1])
    counters = radius.bit_length()
    first = (1 << counters) - radius - 1
    lane = np.arange(width.shape[1] * 64)
    for start in range(0, len(prints), block):
        rows, words = np.arange(start, min(start + block, len(prints))), np.arange(width.shape[1])
        gone = lane[None, :] >= targets
        if others is None:
            gone = gone | (lane[None, :] <= rows[:, None])
        gone = np.packbits(np.broadcast_to(gone, (len(rows), len(lane))), axis=1, bitorder="little").view("<u8")
        counts = [np.full(gone.shape, FULL if first >> k & 1 else 0, np.uint64) for k in range(counters)]
        for plane in range(BITS):
            if plane % 8 == 0:
                left = gone != FULL
                keep, wide = left.any(axis=1), left.any(axis=0)
                if not keep.any():
                    break
                if 2 * keep.sum() * wide.sum() < keep.size * wide.size:
                    rows, words = rows[keep], words[wide]
                    gone, *counts = (x[np.ix_(keep, wide)] for x in (gone, *counts))
            carry = width[plane, words][None, :] ^ np.where(bits[rows, plane], FULL, np.uint64(0))[:, None]
            for k, count in enumerate(counts):
                counts[k], carry = count ^ carry, count & carry
            gone = gone | carry
        else:
            for i in np.flatnonzero((gone != FULL).any(axis=1)):
                near = np.flatnonzero(np.unpackbits((~gone[i]).view(np.uint8), bitorder="little"))
                found(int(rows[i]), words[near // 64] * 64 + near % 64)


def fingerprints(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """(doc_id, print) for each row of ``docs`` (doc_id, text); the unsigned bits are held in a long."""

    def start() -> Callable[[list], dict]:
        return lambda texts: {"print": np.array([fingerprint(t, words_each) for t in texts], np.uint64).view(np.int64)}

    found = measured(docs.select("doc_id", "text"), "text", "m", StructType([StructField("print", LongType())]), start)
    return found.select("doc_id", "m.print")


def near_duplicates(docs: DataFrame, words_each: int = 3, radius: int = 2, block_rows: int = 4096) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; component_id is the lowest doc_id that links reach. Equal
    fingerprints are compared once, whatever the number of copies. Two
    fingerprints within the radius agree in one of ``radius + 1`` bands of
    bits, so only those with equal leading bits of a band are compared; as
    many leading bits count as leave ``block_rows`` fingerprints to a group
    on average, and larger groups are shared out in blocks. No link is lost.
    """
    with arrow_batches_of(docs.sparkSession, "8m"):
        prints = stored(fingerprints(docs, words_each), "fingerprints")
    members = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    width = BITS // (radius + 1)
    leading = min(width, max(0, round(math.log2(max(1, members.count()) / block_rows))))
    keys = [F.shiftright("print", width * (band + 1) - leading).bitwiseAND((1 << leading) - 1) * (radius + 1) + band for band in range(radius + 1)]
    banded = members.select("print", F.explode(F.array(*keys)).alias("key"))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["side", "print"])
        values = cell["print"].to_numpy()
        bits, split = values.view(np.uint64), int((cell["side"] == 0).sum())
        groups = LocalGroups(len(bits))
        if cell["cell_i"].iloc[0] == cell["cell_j"].iloc[0]:
            near_rows(bits, None, radius, groups.link)
        else:
            near_rows(bits[:split], bits[split:], radius, lambda i, js: groups.link(i, js + split))
        linked = np.flatnonzero(groups.label != np.arange(len(bits)))
        return pd.DataFrame({"a": values[linked], "b": values[groups.label[linked]]})

    links = pair_cells(banded, "key", F.col("print"), block_rows).groupBy("key", "cell_i", "cell_j").applyInPandas(link, "a long, b long")
    found = component_ids(members.withColumnRenamed("print", "node"), links)
    return prints.join(found.withColumnRenamed("node", "print"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )
