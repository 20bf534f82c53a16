"""Columns measured from texts in small batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Rows that a task measures at once, so that memory follows the texts and not the batch.
ROWS_AT_ONCE = 256


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but ``used`` under names that no operator takes for its own, and a function that gives them their names back."""
    names = {f"carried_{i}": c for i, c in enumerate(docs.columns) if c not in used}
    own = {c: n for n, c in names.items()}
    return docs.toDF(*(own.get(c, c) for c in docs.columns)), lambda df: df.withColumnsRenamed(names)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches``. After each batch, Arrow gives back what it has freed: Python's processes outlive a task and would keep it."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def measured(docs: DataFrame, text: str, name: str, fields: StructType, start: Callable[[], Callable[[list], dict]]) -> DataFrame:
    """``docs`` with a struct column ``name`` measured from the column ``text``.

    ``start`` runs once in every task and returns the function that takes a
    list of texts (None for null) and returns a list of values per field.
    All other columns pass through untouched.
    """
    at = docs.columns.index(text)
    schema = StructType([*docs.schema.fields, StructField(name, fields)])
    types = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = start()
        for batch in small_batches(batches):
            values = measure(batch.column(at).to_pylist())
            struct = pa.StructArray.from_arrays([pa.array(values[f.name], f.type) for f in types], fields=list(types))
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, schema)
