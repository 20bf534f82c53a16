"""Plants, service areas and irrigation series to counties.

Every conversion aggregates its facts to one row per source key and year
*before* joining the county side (plants per county name, systems and
service areas per area id, watershed cells per unit), so the large table is
reduced with map-side partial sums and the joins only see small, skew-free
inputs. The county layer and crosswalks are dimensions; adaptive execution
broadcasts them when their measured size allows and shuffles otherwise.

Default functions keep the established county formulas (name-only keys,
unweighted consumption, first-month divisor); the
``*_corrected`` variants key counties on state and name (or id), weight
service-area consumption by its share, pad watershed ids and use the true
day-weighted annual mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroroll.functions.ids import normalize_unit_id, strip_quotes
from hydroroll.functions.masks import valid_measure, zero_sentinels
from hydroroll.functions.units import per_capita_demand, to_millions
from hydroroll.operators.aggregate import (
    annual_day_weighted_mean,
    annual_first_month_mean,
    sum_by_zone,
    zero_sum,
)
from hydroroll.operators.calendar import line_calendar, month_calendar
from hydroroll.operators.clean import rename_checked, restrict_years, select_measures
from hydroroll.operators.crosswalk import apportion_inner, match_zones
from hydroroll.operators.reshape import pivot_years, pivot_years_multi
from hydroroll.plans.cells import IRRIGATION_SERIES, PLANT_YEARS, REPORT_YEARS, rate_cells, service_area_rows

COUNTY_DATASETS = ("te", "ps_wd", "ps_cu", *IRRIGATION_SERIES)


def county_names(county_layer: DataFrame) -> DataFrame:
    """The county layer with its ``name`` field checked and renamed ``county``."""
    return rename_checked(county_layer, {"name": "county"})


# --- thermoelectric plants -------------------------------------------------


def _plant_measures(plants: DataFrame) -> DataFrame:
    return plants.select(
        "year", "county", "state", valid_measure("cu_mgd").alias("cu_mgd"), valid_measure("wd_mgd").alias("wd_mgd")
    ).where(F.col("county").isNotNull())


def county_thermoelectric(plants: DataFrame, county_layer: DataFrame) -> DataFrame:
    """(county, year, state, cumgd, wdmgd) matching plants to counties by name.

    A plant row counts once per layer county of its name. Plants are summed
    per (name, year) first; the sum is then multiplied by the number of
    namesakes, which equals adding the row once per match.
    """
    per_name = _plant_measures(plants).groupBy("county", "year").agg(
        F.sum("cu_mgd").alias("cu"), F.sum("wd_mgd").alias("wd"), F.min("state").alias("state")
    )
    namesakes = county_layer.groupBy(F.col("name").alias("county")).agg(F.count("*").alias("k"))
    joined = match_zones(per_name, namesakes, "county")
    k = F.col("k").cast("double")
    return joined.select(
        "county",
        "year",
        "state",
        (F.coalesce(F.col("cu"), F.lit(0.0)) * k).alias("cumgd"),
        (F.coalesce(F.col("wd"), F.lit(0.0)) * k).alias("wdmgd"),
    )


def county_thermoelectric_corrected(plants: DataFrame, county_layer: DataFrame) -> DataFrame:
    """(county_geoid, county, state, year, cumgd, wdmgd), matching on state and name."""
    per_county = (
        _plant_measures(plants)
        .where(F.col("state").isNotNull())
        .groupBy("state", "county", "year")
        .agg(zero_sum("cu_mgd").alias("cumgd"), zero_sum("wd_mgd").alias("wdmgd"))
    )
    layer = county_layer.select("county_geoid", F.col("name").alias("county"), F.col("stusps").alias("state"))
    return match_zones(per_county, layer, ["state", "county"]).select(
        "county_geoid", "county", "state", "year", "cumgd", "wdmgd"
    )


def county_thermoelectric_report(results: DataFrame, years: Sequence[int] = PLANT_YEARS) -> DataFrame:
    """One row per county name: ``cumgd<Y>`` then ``wdmgd<Y>``; state dropped."""
    wide = pivot_years_multi(results, ["county"], [("cumgd", "cumgd"), ("wdmgd", "wdmgd")], years)
    return wide.orderBy(F.asc_nulls_last("county"))


# --- public-supply withdrawals ---------------------------------------------


def _system_demand_by_area(systems: DataFrame) -> DataFrame:
    """Per (sys_id, year): summed pop x per-capita (NULL when all missing)."""
    demand = per_capita_demand(valid_measure("pop"), valid_measure("est_per_capita"))
    return systems.groupBy(F.col("sys_id").alias("wsa_agidf"), "year").agg(F.sum(demand).alias("gpd"))


def _to_counties(areas: DataFrame, crosswalk: DataFrame, value: str, weight: str | None = None) -> DataFrame:
    """Service areas' values in each of their counties: (year, county, state, value), by share if ``weight`` names one."""
    links = crosswalk.select("wsa_agidf", F.col("name").alias("county"), F.col("state_name").alias("state"), "fraction")
    return apportion_inner(areas, links, "wsa_agidf", "wsa_agidf", ["county", "state"], value, weight, out=value)


def county_supply_withdrawal(systems: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(county, year, state, wdgpd): population demand apportioned by share,
    grouped by county name alone; state is the smallest joined state name."""
    contrib = _to_counties(_system_demand_by_area(systems), crosswalk, "gpd", weight="fraction")
    return contrib.groupBy("county", "year").agg(zero_sum(to_millions("gpd")).alias("wdgpd"), F.min("state").alias("state")).select(
        "county", "year", "state", "wdgpd"
    )


def county_supply_withdrawal_corrected(systems: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(state, county, year, wdgpd) grouped by state name and county name."""
    contrib = _to_counties(_system_demand_by_area(systems), crosswalk, "gpd", weight="fraction")
    return sum_by_zone(contrib.withColumn("wdgpd", to_millions("gpd")), ["state", "county", "year"], ["wdgpd"], drop_null_keys=False)


def county_supply_withdrawal_report(results: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """One row per (county, state), ``wdgpd_<Y>`` columns."""
    wide = pivot_years(results, ["county", "state"], "wdgpd", "wdgpd_", years)
    return wide.orderBy(F.asc_nulls_last("county"), F.asc_nulls_last("state"))


# --- public-supply consumption ---------------------------------------------


def county_supply_consumption(volumes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(county, year, state, cumgd): monthly daily rates added over the year,
    copied whole to every county of the area, then divided by 1e6."""
    per_area = service_area_rows(volumes).groupBy("wsa_agidf", "year").agg(F.sum("rate").alias("r"))
    return _to_counties(per_area, crosswalk, "r").groupBy("county", "year").agg(
        to_millions(zero_sum("r")).alias("cumgd"), F.min("state").alias("state")
    ).select("county", "year", "state", "cumgd")


def supply_area_annual_rates(volumes: DataFrame) -> DataFrame:
    """Day-weighted annual consumption rate per service area and year.

    Facility rates are added per area and month; the denominator is the days
    of every (year, month) present anywhere in the volume table.
    """
    rows = service_area_rows(volumes)
    cal = month_calendar(volumes.select("year", "month"))
    monthly = rows.groupBy("wsa_agidf", "year", "month", "days").agg(F.sum("rate").alias("r"))
    return annual_day_weighted_mean(monthly, cal, "wsa_agidf", "r", group=(), places=None, out="a")


def county_supply_consumption_corrected(volumes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(state, county, year, cumgd): annual area rate x share, summed."""
    annual = supply_area_annual_rates(volumes).select("wsa_agidf", "year", F.col("a").alias("cumgd"))
    contrib = _to_counties(annual, crosswalk, "cumgd", weight="fraction")
    return sum_by_zone(contrib, ["state", "county", "year"], ["cumgd"], drop_null_keys=False)


def county_supply_consumption_report(results: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """One row per (county, state), ``cumgd<Y>`` columns."""
    wide = pivot_years(results, ["county", "state"], "cumgd", "cumgd", years)
    return wide.orderBy(F.asc_nulls_last("county"), F.asc_nulls_last("state"))


# --- irrigation --------------------------------------------------------------


def irrigation_weights_long(crosswalk: DataFrame, years: Sequence[int] = REPORT_YEARS, zero_codes: bool = True) -> DataFrame:
    """(huc12, county_geoid, county_name, year, frac_area): one row per input
    row and year; exact no-data codes become 0.0, NULL stays NULL."""
    cols = [f"frac_area_{y}" for y in years]
    src = select_measures(crosswalk, ["huc12", "county_geoid", "county_name"], cols)
    src = zero_sentinels(src, cols) if zero_codes else src
    stacked = F.explode(F.array(*[F.struct(F.lit(int(y)).alias("year"), F.col(c).alias("frac_area")) for y, c in zip(years, cols)]))
    return src.select("huc12", "county_geoid", "county_name", stacked.alias("_w")).select(
        "huc12", "county_geoid", "county_name", "_w.year", "_w.frac_area"
    )


def _irrigation(rates: DataFrame, crosswalk: DataFrame, corrected: bool, datasets: Sequence[str], years: Sequence[int]) -> DataFrame:
    unit_id = normalize_unit_id if corrected else (lambda c: strip_quotes(c, '"'))
    src = restrict_years(rates.where(F.col("dataset").isin(*datasets)), min(years), max(years))
    cells = rate_cells(src, unit_id=unit_id)
    cal = line_calendar(cells)
    if corrected:
        annual = annual_day_weighted_mean(cells, cal, "huc12", "rate", places=None, out="a")
    else:
        annual = annual_first_month_mean(cells, cal, "huc12", "rate", out="a")
    weights = irrigation_weights_long(crosswalk, years).withColumn("huc12", unit_id(F.col("huc12")))
    # Groups exist for every county with a crosswalk unit seen in the dataset,
    # for every year: the weights already carry one row per year.
    units = cells.select("dataset", "huc12").distinct()
    grid = weights.join(units, "huc12")
    joined = grid.join(annual.select("dataset", "huc12", "year", "a"), ["dataset", "huc12", "year"], "left")
    return joined.groupBy("dataset", "county_geoid", F.col("county_name").alias("county"), "year").agg(
        zero_sum(F.col("frac_area") * F.col("a")).alias("wdmgd")
    )


def county_irrigation(rates: DataFrame, crosswalk: DataFrame, datasets: Sequence[str] = IRRIGATION_SERIES, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """(dataset, county_geoid, county, year, wdmgd) with unpadded ids and the
    twelve-times-first-month divisor."""
    return _irrigation(rates, crosswalk, False, datasets, years)


def county_irrigation_corrected(rates: DataFrame, crosswalk: DataFrame, datasets: Sequence[str] = IRRIGATION_SERIES, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """As :func:`county_irrigation` with padded ids and the day-weighted mean."""
    return _irrigation(rates, crosswalk, True, datasets, years)


def county_irrigation_report(results: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """One row per (dataset, county_geoid, county), ``wdmgd<Y>`` columns
    (the consumption series keeps the ``wdmgd`` prefix)."""
    wide = pivot_years(results, ["dataset", "county_geoid", "county"], "wdmgd", "wdmgd", years)
    return wide.orderBy("dataset", F.asc_nulls_last("county_geoid"), F.asc_nulls_last("county"))


# --- all county results ------------------------------------------------------


def county_results_long(
    plants: DataFrame,
    systems: DataFrame,
    volumes: DataFrame,
    rates: DataFrame,
    wsa_crosswalk: DataFrame,
    irrigation_crosswalk: DataFrame,
    county_layer: DataFrame,
) -> DataFrame:
    """Union of the five county datasets, one row per result row and measure:
    (dataset, county, county_geoid, state, year, measure, value)."""
    te = county_thermoelectric(plants, county_layer)
    ps_wd = county_supply_withdrawal(systems, wsa_crosswalk)
    ps_cu = county_supply_consumption(volumes, wsa_crosswalk)
    ir = county_irrigation(rates, irrigation_crosswalk)
    null_s = F.lit(None).cast("string")

    def long(df, dataset, measures, geoid=null_s, state=F.col("state")):
        m = F.explode(F.array(*[F.struct(F.lit(x).alias("measure"), F.col(x).alias("value")) for x in measures]))
        ds = F.lit(dataset) if isinstance(dataset, str) else dataset
        return df.select(
            ds.alias("dataset"), "county", geoid.alias("county_geoid"), state.alias("state"), "year", m.alias("_m")
        ).select("dataset", "county", "county_geoid", "state", "year", "_m.measure", "_m.value")

    return (
        long(te, "te", ["cumgd", "wdmgd"])
        .unionByName(long(ps_wd, "ps_wd", ["wdgpd"]))
        .unionByName(long(ps_cu, "ps_cu", ["cumgd"]))
        .unionByName(long(ir, F.col("dataset"), ["wdmgd"], geoid=F.col("county_geoid"), state=null_s))
    )


def county_map_layer(results_long: DataFrame, county_layer: DataFrame, datasets: Sequence[str] = COUNTY_DATASETS) -> DataFrame:
    """Every layer county, per dataset, with every result of its name.

    A layer row with no result of its name in a dataset keeps one row with
    NULL result columns. ``result_state`` is carried for the supply datasets.
    """
    ds = F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset")
    shapes = county_layer.select(ds, "county_geoid", "name", "stusps", "geometry")
    res = results_long.select(
        "dataset",
        F.col("county").alias("name"),
        F.when(F.col("dataset").isin("ps_wd", "ps_cu"), F.col("state")).alias("result_state"),
        "year",
        "measure",
        "value",
    )
    return shapes.join(res, ["dataset", "name"], "left").select(
        "dataset", "county_geoid", "name", "stusps", "geometry", "result_state", "year", "measure", "value"
    )
