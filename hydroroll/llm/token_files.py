"""Flat token files without an index, and the document lengths found by scanning them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroroll.llm.files import new_name, shared
from hydroroll.llm.tables import small_batches
from hydroroll.llm.words import word_bpe
from hydroroll.sources.tables import stored

#: The end-of-document token of the default vocabulary, and the type of a stored id.
END, ID = 49407, np.dtype("<u2")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end: int = END) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) into flat files; returns (file, ordinal, doc_id) in the order of writing.

    Each task writes one file: the ids of its documents, every document
    closed by ``end``. A null text has only that. The string of a special
    token in a text is ordinary text, so ``end`` never stands within one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, ordinal = word_bpe(vocabulary, special=False), 0
        files, root = shared(folder)
        files.create_dir(root)
        name = new_name("tokens")
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in small_batches(batches):
                for ids in tokens.tokens(batch.column(1).to_pylist()):
                    out.write(np.append(ids, end).astype(ID).tobytes())
                places = np.arange(ordinal, ordinal + batch.num_rows)
                ordinal += batch.num_rows
                yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"] * batch.num_rows), pa.array(places), batch.column(0)], ["file", "ordinal", "doc_id"])

    return stored(docs.select("doc_id", "text").mapInArrow(write, "file string, ordinal long, doc_id long"), "token-files")


def document_lengths(files: DataFrame, end: int = END, block_ids: int = 1 << 22) -> DataFrame:
    """(file, ordinal, first, n_tokens) of each document in the flat files listed in ``files`` (file).

    The files are cut into blocks of ``block_ids`` ids, which tasks search
    for ``end`` independently; a document may run over any number of blocks.
    A running sum and maximum over the blocks of a file then give the number
    of documents and the last separator before each block. ``n_tokens``
    leaves the separator out. Ids after the last one belong to a document
    that isn't finished, and are not returned.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, path = shared(name)
                blocks = range(-(-store.get_file_info(path).size // (ID.itemsize * block_ids)))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(blocks), pa.string()), pa.array(blocks, pa.int64())], ["file", "block"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = shared(row["file"])
                with store.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(ID.itemsize * block_ids, ID.itemsize * block_ids * row["block"]), ID)
                ends = np.flatnonzero(ids == end) + row["block"] * block_ids
                columns = [pa.array([x] * len(ends), t) for x, t in ((row["file"], pa.string()), (row["block"], pa.int64()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.arange(len(ends))), pa.array(ends)], ["file", "block", "place", "at"])

    blocks = stored(files.select("file").distinct().mapInArrow(cut, "file string, block long"), "token-blocks")
    spread = blocks.repartition(max(1, blocks.count()))
    ends = stored(spread.mapInArrow(scan, "file string, block long, place long, at long"), "separators")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summed = ends.groupBy("file", "block").agg(F.count("*").alias("n"), F.max("at").alias("last"))
    carried = summed.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"), F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("previous"))
    within = F.lag("at").over(Window.partitionBy("file", "block").orderBy("place"))
    first = F.coalesce("within", "previous") + 1
    return (
        ends.withColumn("within", within)
        .join(stored(carried, "carried"), ["file", "block"])
        .select("file", (F.col("documents") + F.col("place")).alias("ordinal"), first.alias("first"), (F.col("at") - first).alias("n_tokens"))
    )
