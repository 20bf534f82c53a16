"""Matrix exports of any width: rows hold their cells by column number.

The columns of a matrix stand in a table of their own, its header, so no
schema, task or Spark driver ever holds one column per unit. A matrix has
``*group, row, cells``: ``cells`` lists (column, value) of the cells that have
a value, ascending. Rows and columns are numbered from 1 in each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydroroll.sources.tables import read_table, stored, table_path


def numbered(keys: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """The distinct (group, key) rows with ``name``, their number by ``key`` within the group.

    All tasks sort together, so that a group may have any number of keys.
    """
    ordered = keys.select(group, key).distinct().repartitionByRange(group, key).sortWithinPartitions(group, key)
    ordered = stored(ordered.select(group, key, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")), "numbered-keys")
    parts = ordered.groupBy(group, "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(group, "_part", "_first", before.alias("_before"))
    return ordered.join(parts, [group, "_part"]).select(group, key, (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias(name))


def matrix(cells: DataFrame, group: str, rows: DataFrame, row_key: str, columns: DataFrame, column_key: str, value: str) -> DataFrame:
    """The matrix of ``cells`` (group, row_key, column_key, value).

    ``rows`` and ``columns`` number the keys as ``row`` and ``column``. Cells that
    are NULL are left out, and copies of a cell count once.
    """
    placed = cells.where(F.col(value).isNotNull()).join(columns, [group, column_key]).join(rows, [group, row_key])
    return placed.groupBy(group, "row").agg(_in_order("column", value))


def transposed(matrix: DataFrame, group: str) -> DataFrame:
    """The matrix on its side: each cell changes its row for its column, in one shuffle."""
    cells = matrix.select(group, "row", F.explode("cells").alias("cell"))
    return cells.select(group, F.col("cell.column").alias("row"), F.col("row").alias("column"), F.col("cell.value").alias("value")).groupBy(group, "row").agg(_in_order("column", "value"))


def _in_order(place: str, value: str) -> Column:
    return F.array_sort(F.collect_set(F.struct(F.col(place).alias("column"), F.col(value).alias("value")))).alias("cells")


def all_cells(cells: str, width: Column) -> Column:
    """The values of a row from the first column to the last, NULL where it has none."""
    ends = F.concat(cells, F.array(F.struct((width + 1).alias("column"), F.lit(None).cast("double").alias("value"))))
    before = F.concat(F.array(F.lit(0).cast("long")), F.col(cells)["column"])
    filled = F.zip_with(ends, before, lambda cell, last: F.concat(F.array_repeat(F.lit(None).cast("double"), (cell["column"] - last - 1).cast("int")), F.array(cell["value"])))
    return F.slice(F.flatten(filled), F.lit(1), width.cast("int"))


def series_of_units(matrix: DataFrame, header: DataFrame, rows: DataFrame, group: str, unit: str, value: str) -> DataFrame:
    """(group, unit, position, value): for each column of ``matrix``, its cells from the first row to the last."""
    lengths = rows.groupBy(group).agg(F.count("*").alias("_length"))
    series = header.join(transposed(matrix, group).withColumnRenamed("row", "column"), [group, "column"], "left").join(F.broadcast(lengths), group)
    none = F.array().cast("array<struct<column: bigint, value: double>>")
    series = series.withColumn("cells", F.coalesce("cells", none))
    return series.select(group, unit, F.col("column").alias("position"), all_cells("cells", F.col("_length")).alias(value))


def write_matrix(cells: DataFrame, group: str, row_key: str, column_key: str, value: str, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write ``cells`` as the tables ``matrix``, ``header`` (column and its key) and ``rows`` (row and its key) of ``out_dir``, and return them."""
    parts = {"rows": numbered(cells, group, row_key, "row"), "header": numbered(cells, group, column_key, "column")}
    tables = {}
    for name, keys in parts.items():
        keys.write.parquet(table_path(out_dir, name))
        tables[name] = read_table(cells.sparkSession, out_dir, name)
    matrix(cells, group, tables["rows"], row_key, tables["header"], column_key, value).write.parquet(table_path(out_dir, "matrix"))
    return read_table(cells.sparkSession, out_dir, "matrix"), tables["header"], tables["rows"]


def check_transposed(series: DataFrame, matrix: DataFrame, group: str, value: str) -> None:
    """Turn ``series`` (group, position, value) back and raise ``ValueError`` if that isn't ``matrix``."""
    cells = series.select(group, F.col("position").alias("column"), F.posexplode(value).alias("_place", "value")).where("value is not null")
    back = cells.groupBy(group, (F.col("_place") + 1).cast("long").alias("row")).agg(_in_order("column", "value")).withColumnRenamed("cells", "_back")
    other = matrix.join(back, [group, "row"], "full").where(~F.col("cells").eqNullSafe(F.col("_back"))).select(group, "row").take(1)
    if other:
        raise ValueError(f"row {other[0]['row']} of {other[0][group]} changed when it was transposed")
