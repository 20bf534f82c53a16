"""Typed views of the fact tables, shared by every conversion.

Each view adds the canonical unit id, the days of the cell's month and the
measure masked to NULL when it is missing (NULL, NaN, 999 or 888). Only the
columns a job needs are selected, so the Parquet scans read nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroroll.functions.ids import normalize_unit_id, numeric_unit_id
from hydroroll.functions.masks import nan_to_null, valid_measure
from hydroroll.functions.units import days_in_month, volume_to_daily_rate

RATE_SERIES = (
    "te_cu_gw",
    "te_cu_sw",
    "te_wd_gw",
    "te_wd_sw",
    "ir_wd_gw",
    "ir_wd_sw",
    "ir_wd_tot",
    "ir_cu",
    "ps_wd_gw",
    "ps_wd_sw",
    "ps_wd_tot",
)
VOLUME_DATASET = "ps_cu"
STATE_DATASETS = (*RATE_SERIES, VOLUME_DATASET)
IRRIGATION_SERIES = ("ir_wd_tot", "ir_cu")
REPORT_YEARS = tuple(range(2000, 2021))
PLANT_YEARS = tuple(range(2008, 2021))


def rate_cells(rates: DataFrame, unit_id=normalize_unit_id) -> DataFrame:
    """(dataset, source_row, huc12, year, month, days, rate) with ``rate`` NULL
    when the cell is not valid. ``unit_id`` maps the raw header id."""
    return rates.select(
        "dataset",
        "source_row",
        unit_id(F.col("huc12")).alias("huc12"),
        "year",
        "month",
        days_in_month("year", "month").alias("days"),
        valid_measure("rate").alias("rate"),
    )


def volume_rows(volumes: DataFrame, mask_codes_first: bool = False) -> DataFrame:
    """Facility volume rows keyed by numeric unit id, with the daily rate.

    ``rate`` is ``m3 / 3785.41178 / days``; NULL and NaN volumes give NULL.
    With ``mask_codes_first`` the no-data codes are also removed before the
    conversion; otherwise a raw 999 is converted like any volume.
    """
    volume = valid_measure("ps_cu_m3_mtot") if mask_codes_first else nan_to_null("ps_cu_m3_mtot")
    days = days_in_month("year", "month")
    return (
        volumes.select(
            numeric_unit_id(F.col("huc12")).alias("huc12"),
            "facility_id",
            "year",
            "month",
            volume_to_daily_rate(volume, days).alias("rate"),
        )
        .where(F.col("huc12").isNotNull())
    )


def service_area_rows(volumes: DataFrame) -> DataFrame:
    """Facility volumes by service area with masked daily rate; NULL areas drop."""
    days = days_in_month("year", "month")
    return volumes.where(F.col("wsa_agidf").isNotNull()).select(
        "wsa_agidf",
        "facility_id",
        "year",
        "month",
        days.alias("days"),
        volume_to_daily_rate(valid_measure("ps_cu_m3_mtot"), days).alias("rate"),
    )
