"""Where public-supply water comes from and who depends on it.

Facility volumes are summed per watershed, service area and year first, so
the joins with shares and populations see one row for each of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroroll.functions.ids import numeric_unit_id
from hydroroll.functions.masks import mask_sentinels, nan_to_null, valid_measure
from hydroroll.functions.units import GALLONS_PER_M3_MILLION
from hydroroll.operators.aggregate import zero_sum
from hydroroll.operators.crosswalk import natural_join
from hydroroll.plans.checks import latest_system_years


def area_sources(volumes: DataFrame) -> DataFrame:
    """(huc12, wsa_agidf, year, mg): million gallons per watershed and service area; either may be NULL."""
    valid = mask_sentinels(volumes, ["ps_cu_m3_mtot"]).where(F.col("ps_cu_m3_mtot").isNotNull())
    return valid.groupBy(numeric_unit_id("huc12").alias("huc12"), "wsa_agidf", "year").agg(
        (F.sum("ps_cu_m3_mtot") / F.lit(GALLONS_PER_M3_MILLION)).alias("mg")
    )


def _state_shares(links: DataFrame, key: str, share: str, state: str) -> DataFrame:
    """(key, state, share) with the usable shares of ``links`` added up, repeated rows included."""
    usable = links.select(key, F.col("stusps").alias(state), nan_to_null(share).alias(f"{state}_share"))
    return usable.where(F.col(f"{state}_share").isNotNull()).groupBy(key, state).agg(F.sum(f"{state}_share").alias(f"{state}_share"))


def supply_transfers(volumes: DataFrame, state_crosswalk: DataFrame, area_crosswalk: DataFrame, county_layer: DataFrame) -> DataFrame:
    """(from_state, to_state, year, mg): water by the states of its watershed and of its service area.

    Water without a share in any state has the NULL state. Shares aren't
    rescaled.
    """
    areas = natural_join(area_crosswalk.select("wsa_agidf", "county_geoid", "fraction"), county_layer.select("county_geoid", "stusps"))
    origins = _state_shares(state_crosswalk, "huc12", "frac2", "from_state")
    destinations = _state_shares(areas, "wsa_agidf", "fraction", "to_state")
    shared = area_sources(volumes).join(origins, "huc12", "left").join(destinations, "wsa_agidf", "left")
    whole = F.lit(1.0)
    part = F.col("mg") * F.coalesce("from_state_share", whole) * F.coalesce("to_state_share", whole)
    return shared.groupBy("from_state", "to_state", "year").agg(F.sum(part).alias("mg"))


def source_water_dependence(volumes: DataFrame, systems: DataFrame) -> DataFrame:
    """(huc12, year, n_areas, people, people_sole): who drinks from each watershed.

    A service area's people are dealt to its watersheds by volume; those of
    an area with a single watershed count as ``people_sole``. Areas without a
    known population in a year are left out.
    """
    drawn = area_sources(volumes.where("ps_cu_m3_mtot > 0")).where(F.col("huc12").isNotNull() & F.col("wsa_agidf").isNotNull())
    area = Window.partitionBy("wsa_agidf", "year")
    drawn = drawn.withColumns({"share": F.col("mg") / F.sum("mg").over(area), "n_sources": F.count("*").over(area)})
    people = latest_system_years(systems).select(F.col("sys_id").alias("wsa_agidf"), "year", valid_measure("pop").alias("pop"))
    return drawn.join(people.where(F.col("pop").isNotNull()), ["wsa_agidf", "year"]).groupBy("huc12", "year").agg(
        F.count("*").alias("n_areas"),
        F.sum(F.col("pop") * F.col("share")).alias("people"),
        zero_sum(F.when(F.col("n_sources") == 1, F.col("pop"))).alias("people_sole"),
    )
