"""Restartable multi-dataset conversions that write reports and map layers.

A run first writes the long results of every dataset once, as a Parquet
table under the output folder; all reports and layers are then derived
from that table, so the conversion itself runs once however many outputs
there are, and the lineage of each output is short. Every output is a
separate Spark write into a staging folder that is renamed into place
when complete; a rerun after a stop skips the outputs in place and writes
the rest, which gives
identical files because every output is a deterministic function of the
inputs and part files get stable names.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, BinaryType

from hydroroll.operators.crosswalk import attach_geometry
from hydroroll.operators.reshape import pivot_years, sort_report
from hydroroll.plans import county, state
from hydroroll.plans.cells import PLANT_YEARS, REPORT_YEARS, STATE_DATASETS
from hydroroll.plans.checks import assert_layers_unique
from hydroroll.session import sized_shuffles
from hydroroll.sources import fs
from hydroroll.sources.ingest import ingest_tables, ingest_wide_series
from hydroroll.sources.io import write_layer, write_report_csv
from hydroroll.sources.tables import Tables, read_table, table_path

# Columns and types each conversion reads, checked before anything is written.
REQUIRED = {
    "watershed_rates": {"dataset": StringType(), "source_row": LongType(), "huc12": StringType(), "year": IntegerType(), "month": IntegerType(), "rate": DoubleType()},
    "supply_volumes": {"huc12": StringType(), "wsa_agidf": StringType(), "facility_id": StringType(), "year": IntegerType(), "month": IntegerType(), "ps_cu_m3_mtot": DoubleType()},
    "plant_years": {"year": IntegerType(), "county": StringType(), "state": StringType(), "cu_mgd": DoubleType(), "wd_mgd": DoubleType()},
    "system_years": {"sys_id": StringType(), "year": IntegerType(), "pop": DoubleType(), "est_per_capita": DoubleType()},
    "state_crosswalk": {"huc12": StringType(), "stusps": StringType(), "frac2": DoubleType()},
    "wsa_county_crosswalk": {"wsa_agidf": StringType(), "name": StringType(), "state_name": StringType(), "fraction": DoubleType()},
    "irrigation_crosswalk": {"huc12": StringType(), "county_geoid": StringType(), "county_name": StringType(), **{f"frac_area_{y}": DoubleType() for y in REPORT_YEARS}},
    "state_layer": {"stusps": StringType(), "state_name": StringType(), "geometry": BinaryType()},
    "county_layer": {"county_geoid": StringType(), "name": StringType(), "stusps": StringType(), "geometry": BinaryType()},
}


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise ``ValueError`` when a required column is absent or mistyped."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = [
        f"{c} missing" if c not in have else f"{c} is {have[c].simpleString()}, expected {t.simpleString()}"
        for c, t in REQUIRED[table].items()
        if c not in have or have[c] != t
    ]
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))


DONE_MARKER = "_DONE"
STAGING = "_staging"


def _write_once(spark: SparkSession, out_dir: str, rel: str, make: Callable[[], DataFrame], writer: Callable[[DataFrame, str], None]) -> bool:
    """Write ``make()`` to ``out_dir/rel`` unless that output exists already.

    The output is written to a new folder under the run's ``_staging``
    folder, its part files get stable names, a ``_DONE`` marker is added,
    and the folder is then renamed into place. ``path`` therefore either
    does not exist or holds a complete output; nothing is ever deleted, and
    a stopped run only leaves an unused staging folder behind.
    """
    path = os.path.join(out_dir, rel)
    if fs.exists(spark, os.path.join(path, DONE_MARKER)):
        return False
    if fs.exists(spark, path):
        raise FileExistsError(f"{path} is not a finished output of a run")
    staged = os.path.join(out_dir, STAGING, uuid.uuid4().hex)
    writer(make(), staged)
    fs.stabilize_part_names(spark, staged)
    fs.write_text(spark, os.path.join(staged, DONE_MARKER), "")
    if not fs.publish(spark, staged, path):
        raise OSError(f"{staged} could not be moved to {path}")
    return True


def _bind_inputs(spark: SparkSession, inputs: Mapping[str, str], out_dir: str) -> None:
    """Record which inputs (folder by table) the outputs of ``out_dir`` come from.

    A run over the same files goes on where an earlier one stopped. Other
    files raise ``ValueError``, as their results must not mix with the
    finished outputs: give them a new folder.
    """
    now = "\n".join(f"{t} {fs.signature(spark, table_path(folder, t))}" for t, folder in inputs.items())
    record = os.path.join(out_dir, "_inputs")
    if not fs.exists(spark, record):
        fs.write_text(spark, record, now)
    elif fs.read_text(spark, record) != now:
        raise ValueError(f"{out_dir} holds outputs of other inputs than {', '.join(sorted(set(inputs.values())))} has now")


def _checked_inputs(spark: SparkSession, inputs: Mapping[str, str], folder: str, out_dir: str) -> list[DataFrame]:
    """The input tables, once their columns and the layers of ``folder`` have passed the checks."""
    tables = [read_table(spark, where, name) for name, where in inputs.items()]
    for name, table in zip(inputs, tables, strict=True):
        validate_schema(table, name)
    check_layers(spark, folder)
    _bind_inputs(spark, inputs, out_dir)
    return tables


def _results_table(spark: SparkSession, out_dir: str, make: Callable[[], DataFrame]) -> DataFrame:
    _write_once(spark, out_dir, "results", make, lambda df, p: df.write.partitionBy("dataset").parquet(p))
    return spark.read.parquet(os.path.join(out_dir, "results")).select(*make().columns)


def _years_by_dataset(results: DataFrame) -> dict[str, list[int]]:
    """The (dataset, year) pairs present: a few hundred rows of metadata."""
    pairs = results.select("dataset", "year").distinct().collect()
    out: dict[str, list[int]] = {}
    for r in pairs:
        out.setdefault(r["dataset"], []).append(int(r["year"]))
    return {k: sorted(v) for k, v in out.items()}


def while_sized(convert: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Runs a conversion with shuffle partitions that suit its inputs."""

    @wraps(convert)
    def run(spark: SparkSession, folder: str, *args, **options) -> DataFrame:
        with sized_shuffles(spark, folder):
            return convert(spark, folder, *args, **options)

    return run


@while_sized
def convert_states(
    spark: SparkSession, folder: str, out_dir: str, datasets: Sequence[str] = STATE_DATASETS, facts: str | None = None
) -> DataFrame:
    """Run the state conversion for all datasets; write reports and layers.

    ``facts`` is the folder of the rate and volume tables, if they don't lie
    in ``folder`` with the crosswalk and the layer.

    While it runs, the number of shuffle partitions follows the size of the
    inputs. Returns the long results (dataset, stusps, year,
    value).
    """
    inputs = dict.fromkeys(("watershed_rates", "supply_volumes"), facts or folder) | dict.fromkeys(("state_crosswalk", "state_layer"), folder)
    rates, volumes, crosswalk, layer = _checked_inputs(spark, inputs, folder, out_dir)
    results = _results_table(spark, out_dir, lambda: state.state_results(rates, volumes, crosswalk))
    years = _years_by_dataset(results)
    for ds in datasets:
        own = years.get(ds, [])
        rows = results.where(F.col("dataset") == ds)

        def report(rows=rows, own=own):
            return sort_report(pivot_years(rows, ["stusps"], "value", "year", own), ["stusps"])

        _write_once(spark, out_dir, os.path.join("reports", ds), report, write_report_csv)

        def map_layer(report=report):
            return attach_geometry(layer.select("stusps", "state_name", "geometry"), report(), "stusps")

        _write_once(spark, out_dir, os.path.join("layers", ds), map_layer, write_layer)
    return results


@while_sized
def convert_counties(spark: SparkSession, folder: str, out_dir: str, facts: str | None = None) -> DataFrame:
    """Run the county conversion: plants, supply withdrawals and consumption,
    two irrigation series; write five reports and five layers.

    ``facts`` is the folder of the plants, systems, volumes, rates and the
    irrigation crosswalk, if they don't lie in ``folder`` with the rest.

    While it runs, the number of shuffle partitions follows the size of the
    inputs. Returns the long results (dataset, county,
    county_geoid, state, year, measure, value).
    """
    own = ("plant_years", "system_years", "supply_volumes", "watershed_rates", "irrigation_crosswalk")
    inputs = dict.fromkeys(own, facts or folder) | dict.fromkeys(("wsa_county_crosswalk", "county_layer"), folder)
    plants, systems, volumes, rates, irrigation, areas, layer = _checked_inputs(spark, inputs, folder, out_dir)
    county.county_names(layer)  # the layer must carry a name field
    results = _results_table(
        spark,
        out_dir,
        lambda: county.county_results_long(plants, systems, volumes, rates, areas, irrigation, layer),
    )

    def measure(ds, m):
        return results.where((F.col("dataset") == ds) & (F.col("measure") == m)).withColumnRenamed("value", m)

    reports = {
        "te": lambda: county.county_thermoelectric_report(
            measure("te", "cumgd").join(measure("te", "wdmgd").select("county", "year", "wdmgd"), ["county", "year"], "full"), PLANT_YEARS
        ),
        "ps_wd": lambda: county.county_supply_withdrawal_report(measure("ps_wd", "wdgpd")),
        "ps_cu": lambda: county.county_supply_consumption_report(measure("ps_cu", "cumgd")),
        "ir_wd_tot": lambda: county.county_irrigation_report(measure("ir_wd_tot", "wdmgd")).drop("dataset"),
        "ir_cu": lambda: county.county_irrigation_report(measure("ir_cu", "wdmgd")).drop("dataset"),
    }
    shapes = layer.select("county_geoid", "name", "stusps", "geometry")
    for ds, report in reports.items():
        _write_once(spark, out_dir, os.path.join("reports", ds), report, write_report_csv)
        join_key = F.col("name") == F.col("county")

        def map_layer(report=report):
            r = report()
            if "county_geoid" in r.columns:
                r = r.withColumnRenamed("county_geoid", "result_geoid")
            return shapes.join(r, join_key, "left").drop("county")

        _write_once(spark, out_dir, os.path.join("layers", ds), map_layer, write_layer)
    return results


def convert_state_files(spark: SparkSession, series: Mapping[str, str], volumes: str, folder: str, out_dir: str) -> DataFrame:
    """Run the state conversion from CSV files: one month-by-unit file per rate series, and the facility volumes.

    ``folder`` holds the crosswalk and the layer. The facts are read from the
    files once, into tables under ``out_dir``; results as in `convert_states`.
    """
    facts = os.path.join(out_dir, "facts")
    ingest_wide_series(spark, series, facts)
    ingest_tables(spark, {"supply_volumes": volumes}, REQUIRED, facts)
    return convert_states(spark, folder, out_dir, facts=facts)


def convert_county_files(spark: SparkSession, series: Mapping[str, str], tables: Mapping[str, str], folder: str, out_dir: str) -> DataFrame:
    """Run the county conversion from CSV files.

    ``series`` holds a month-by-unit file for each of ir_wd_tot and ir_cu,
    ``tables`` the headed files of plant_years, system_years, supply_volumes
    and irrigation_crosswalk. ``folder`` holds the service area crosswalk and
    the layers; results as in `convert_counties`.
    """
    facts = os.path.join(out_dir, "facts")
    ingest_wide_series(spark, series, facts)
    ingest_tables(spark, tables, REQUIRED, facts)
    return convert_counties(spark, folder, out_dir, facts=facts)


def convert_datasets(spark: SparkSession, folder: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both conversions over one folder of tables, sharing its layers:
    state outputs under ``out_dir/states``, county outputs under
    ``out_dir/counties``. Stops before writing when the layers are not unique."""
    check_layers(spark, folder)
    return convert_states(spark, folder, os.path.join(out_dir, "states")), convert_counties(spark, folder, os.path.join(out_dir, "counties"))


def check_layers(spark: SparkSession, folder: str) -> None:
    """Stop with an error when a boundary layer has duplicate keys."""
    t = Tables(spark, folder)
    assert_layers_unique(t.state_layer, t.county_layer)


__all__ = ["REQUIRED", "check_layers", "convert_counties", "convert_county_files", "convert_datasets", "convert_state_files", "convert_states", "validate_schema"]
