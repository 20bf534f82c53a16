"""Scans and sinks: headed CSV facts, very wide month-by-unit CSV series,
boundary and crosswalk layers, CSV reports and Parquet map layers."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from hydroroll.operators.clean import clean_name, coerce_types, normalize_columns, rename_checked


def read_table_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType | Mapping[str, DataType] | None = None) -> DataFrame:
    """Read headed CSV facts with standard quoting.

    Cells are read as text, so a quoted field keeps its commas and an
    apostrophe stays part of a name; header names are trimmed, unquoted and
    lower-cased; cells are then typed by ``schema`` (unreadable cells, such as
    empty strings or ``n/a`` in a numeric column, become NULL).
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    df = normalize_columns(raw)
    return coerce_types(df, schema) if schema is not None else df


def read_wide_series(
    spark: SparkSession,
    path: str | Sequence[str],
    id_cols: Sequence[str] = ("year", "month"),
    unit: str = "huc12",
    value: str = "rate",
    partitions: int | None = None,
    ignore: Sequence[str] = ("", "index", "unnamed: 0"),
) -> DataFrame:
    """Read month-by-unit CSV files whose header holds the unit ids.

    Returns ``(source_file, source_row, <unit>, year, month, <value>)``, one
    row per cell, empty cells kept as NULL so the calendar still sees every
    line. ``source_row`` grows with the line's position in its file.

    The files are read as text, never through a CSV schema, so the width is
    not limited by Spark's column cap or by planning cost:

    1. a header is a line that names all ``id_cols``, wherever they stand; a
       file without one is an error;
    2. the header line of each file becomes one list of ids; fields named in
       ``ignore``, such as a row index, hold no unit;
    3. each data line takes its year and month from the header positions of
       those fields;
    4. the few long lines are spread over ``partitions`` tasks, each line
       meets the list of its file, and only then are its cells exploded. So
       a join handles lines, not cells. The lists grow with the files' number
       and width, so Spark decides by their size whether to broadcast them.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("source_file"))
    return wide_cells(lines, id_cols, unit, value, partitions, ignore)


def wide_cells(
    lines: DataFrame,
    id_cols: Sequence[str] = ("year", "month"),
    unit: str = "huc12",
    value: str = "rate",
    partitions: int | None = None,
    ignore: Sequence[str] = ("", "index", "unnamed: 0"),
) -> DataFrame:
    """`read_wide_series` for files whose ``lines`` (source_file, value) have been read already."""
    data = wide_lines(lines, id_cols, partitions, ignore)
    cells = F.transform("_cells", lambda c, i: F.struct(F.get("_units", i).alias("unit"), c.alias("text")))
    values = data.select("source_file", "source_row", *(c.lower() for c in id_cols), F.explode(cells).alias("_cell")).where("_cell.unit is not null")
    return values.select(
        "source_file",
        "source_row",
        F.col("_cell.unit").alias(unit),
        *(c.lower() for c in id_cols),
        F.trim(F.translate("_cell.text", '"', "")).try_cast("double").alias(value),
    )


def wide_lines(
    lines: DataFrame, id_cols: Sequence[str] = ("year", "month"), partitions: int | None = None, ignore: Sequence[str] = ("", "index", "unnamed: 0")
) -> DataFrame:
    """(source_file, source_row, *id_cols, _cells, _units): the data lines that hold a cell of any unit, not yet cut into cells.

    ``_units`` has the unit id of each of the ``_cells``, NULL for fields that hold no unit.
    """
    id_cols = [c.lower() for c in id_cols]
    text = F.col("value")
    is_header = F.lit(True)
    for c in id_cols:
        is_header = is_header & text.rlike(rf"""(?i)(^|,)[\s"']*{re.escape(c)}[\s"']*(,|$)""")
    lines = lines.select(
        "source_file",
        F.monotonically_increasing_id().alias("source_row"),
        F.split(text, ",").alias("_cells"),
        F.coalesce(is_header, F.lit(False)).alias("_header"),
    )
    names = lines.where("_header").select("source_file", F.transform("_cells", lambda c: F.trim(F.translate(c, "\"'", ""))).alias("_names"))
    places = [F.array_position(F.transform("_names", F.lower), c).cast("int").alias(f"_p_{c}") for c in id_cols]
    units = F.transform("_names", lambda n: F.when(~F.lower(n).isin(*id_cols, *ignore), n))
    headers = names.select("source_file", *places, units.alias("_units"))

    def field(c):
        cell = F.element_at("_cells", F.col(f"_p_{c}"))
        return F.trim(F.translate(cell, '"', "")).try_cast("double").try_cast("int").alias(c)

    if partitions is None:
        partitions = lines.sparkSession.sparkContext.defaultParallelism
    data = lines.where("not _header").repartition(partitions, "source_row").join(headers, "source_file", "left")
    missing = F.raise_error(F.concat(F.lit(f"no header with {', '.join(id_cols)} in "), "source_file")).cast("boolean")
    data = data.where(F.when(F.col("_units").isNull(), missing).otherwise(F.lit(True)))
    data = data.where(F.exists(F.slice("_units", F.lit(1), F.size("_cells")), lambda u: u.isNotNull()))
    return data.select("source_file", "source_row", *[field(c) for c in id_cols], "_cells", "_units")


def read_layer(spark: SparkSession, path: str, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Load a boundary or crosswalk layer (Parquet, geometry as WKB bytes),
    lower-case its field names and apply checked renames."""
    df = normalize_columns(spark.read.parquet(path))
    return rename_checked(df, {clean_name(k): v for k, v in rename.items()}) if rename else df


def write_report_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report as one headed CSV file.

    Reports have one row per zone, so they are small; ``coalesce(1)`` keeps
    the row order given by the sort before it. Missing values are written
    as empty fields. ``mode`` is Spark's save mode: by default an existing
    ``path`` is an error; pass ``"overwrite"`` to replace earlier output.
    """
    (
        df.coalesce(1)
        .write.mode(mode)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def write_report_text(lines: DataFrame, path: str) -> None:
    """Write ``lines`` (dataset, line, text) as one UTF-8 file per dataset, in a folder ``dataset=<name>`` each.

    A dataset's report has a line per zone, so one task writes it.
    """
    lines.repartition("dataset").sortWithinPartitions("dataset", "line").select("dataset", "text").write.partitionBy("dataset").text(path)


def write_layer(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a map layer (attributes, results and WKB geometry) as Parquet.

    ``mode`` as in :func:`write_report_csv`.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_wide_series_csv(
    cells: DataFrame,
    path: str,
    unit: str = "huc12",
    value: str = "rate",
    line: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write long (unit, year, month, value) cells as a month-by-unit CSV.

    The header lists the unit ids in ascending order; each line holds one
    (year, month), or one ``line`` id when given, with its values in header order and empty fields where
    a unit has no value. Without ``line``, a month whose cells come more than
    once takes as many lines. Lines are assembled on the executors from the cells
    of that line, so the width is limited only by the size of one line.
    """
    keys = [line or "_copy", "year", "month"]
    if line is None:
        copies = Window.partitionBy("year", "month", unit).orderBy(value)
        cells = cells.withColumn("_copy", F.row_number().over(copies))
    # The header is one line of the file: the sorted unit ids, bounded by
    # the file's width. Positions come from exploding that one array.
    header_ids = cells.select(unit).distinct().agg(F.array_sort(F.collect_list(unit)).alias("_ids"))
    ranked = header_ids.select(F.posexplode("_ids").alias("_i", unit))
    width = ranked.count()
    # Each cell brings the commas since the one before it, so a line costs
    # as much as it has cells.
    before = F.lag("_i", 1, 0).over(Window.partitionBy(*keys).orderBy("_i"))
    piece = F.concat(F.repeat(F.lit(","), F.col("_i") - before), F.coalesce(F.col(value).cast("string"), F.lit("")))
    per_line = (
        cells.join(ranked, unit)
        .withColumn("_piece", piece)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("_i", "_piece"))).alias("_cells"), F.max("_i").alias("_last"))
    )
    values = F.concat(F.array_join("_cells._piece", ""), F.repeat(F.lit(","), F.lit(width - 1) - F.col("_last")))
    body = per_line.select(*keys, F.concat_ws(",", F.col("year").cast("string"), F.col("month").cast("string"), values).alias("value"))
    header = header_ids.select(F.concat_ws(",", F.lit("year"), F.lit("month"), F.array_join("_ids", ",")).alias("value"))
    order = [F.lit(0).cast("long").alias(k) for k in keys]
    out = header.select(F.lit(0).alias("_o"), *order, "value").unionByName(
        body.select(F.lit(1).alias("_o"), *[F.col(k).cast("long").alias(k) for k in keys], "value")
    )
    out.orderBy("_o", *keys).select("value").coalesce(1).write.mode(mode).text(path)
