"""Data-quality checks on the inputs of the conversions.

Each check explains a way the conversions can silently gain or lose water:
shares that do not add up to one, units missing from a crosswalk, ids that
lost their leading zero, months repeated or missing in a series file,
no-data codes that escape masking, repeated records and revisions.

All checks are group-bys and joins against small dimensions; none collects
data to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroroll.functions.ids import canonical_huc12, numeric_unit_id, pad_code
from hydroroll.functions.masks import NO_DATA_CODES, is_missing_measure, is_no_data_code, valid_measure
from hydroroll.functions.units import days_in_month, volume_to_daily_rate
from hydroroll.operators.aggregate import zero_sum
from hydroroll.operators.crosswalk import apportion, dense_grid
from hydroroll.plans.cells import IRRIGATION_SERIES, REPORT_YEARS, service_area_rows, volume_rows
from hydroroll.sources.tables import stored

TOLERANCE = 1e-6


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# --- crosswalk shares ----------------------------------------------------------


def state_crosswalk_weight_sums(crosswalk: DataFrame) -> DataFrame:
    """Per watershed: rows, states, share sum, NULL shares and an ``off`` flag."""
    agg = crosswalk.groupBy("huc12").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("stusps").alias("n_states"),
        zero_sum("frac2").alias("share_sum"),
        _count_if(F.col("frac2").isNull()).alias("n_null"),
    )
    return agg.withColumn("off", (F.col("n_null") > 0) | (F.abs(F.col("share_sum") - 1.0) > TOLERANCE))


def irrigation_weight_sums(crosswalk: DataFrame, years=REPORT_YEARS) -> DataFrame:
    """Per watershed and year: counties, share sum with codes as 0.0, counts."""
    from hydroroll.plans.county import irrigation_weights_long

    weights = irrigation_weights_long(crosswalk, years, zero_codes=False)
    w = F.col("frac_area")
    code = is_no_data_code(w)
    agg = weights.groupBy("huc12", "year").agg(
        F.countDistinct("county_geoid").alias("n_counties"),
        zero_sum(F.when(code, F.lit(0.0)).otherwise(w)).alias("share_sum"),
        _count_if(code).alias("n_codes"),
        _count_if(w.isNull()).alias("n_null"),
    )
    return agg.withColumn("off", F.abs(F.col("share_sum") - 1.0) > TOLERANCE)


def wsa_weight_sums(crosswalk: DataFrame) -> DataFrame:
    """Per service area: rows, counties, share sum, NULL shares, ``off`` flag."""
    agg = crosswalk.groupBy("wsa_agidf").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("county_geoid").alias("n_counties"),
        zero_sum("fraction").alias("share_sum"),
        _count_if(F.col("fraction").isNull()).alias("n_null"),
    )
    return agg.withColumn("off", (F.col("n_null") > 0) | (F.abs(F.col("share_sum") - 1.0) > TOLERANCE))


# --- coverage --------------------------------------------------------------------


def _flag_outside(annual: DataFrame, crosswalk: DataFrame) -> DataFrame:
    members = crosswalk.select("huc12").distinct().withColumn("_in", F.lit(True))
    return annual.join(members, "huc12", "left").withColumn("outside", F.col("_in").isNull()).drop("_in")


def units_outside_crosswalk(rates: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per (dataset, year): units, units outside the crosswalk, and their rates."""
    from hydroroll.plans.state import unit_annual_rates

    flagged = _flag_outside(unit_annual_rates(rates), crosswalk)
    return flagged.groupBy("dataset", "year").agg(
        F.count("*").alias("n_units"),
        _count_if(F.col("outside")).alias("n_outside"),
        zero_sum("annual_rate").alias("total_rate"),
        zero_sum(F.when(F.col("outside"), F.col("annual_rate"))).alias("outside_rate"),
    )


def state_coverage(rates: DataFrame, crosswalk: DataFrame, layer: DataFrame) -> DataFrame:
    """Per layer state and series: in the crosswalk?, feeding units, all zero?"""
    from hydroroll.plans.state import unit_annual_rates

    annual = stored(unit_annual_rates(rates, with_volume=True), "unit-rates")
    grid = dense_grid(layer.select("stusps").distinct(), annual.select("dataset").distinct())
    in_xw = crosswalk.select("stusps").distinct().withColumn("in_crosswalk", F.lit(True))
    used = annual.where("n_valid > 0").select("dataset", "huc12").distinct()
    feeding = (
        crosswalk.select("huc12", "stusps")
        .join(used, "huc12")
        .groupBy("dataset", "stusps")
        .agg(F.countDistinct("huc12").alias("n_units"))
    )
    states = apportion(annual, crosswalk, "huc12", "stusps", "frac2", "annual_rate", periods=annual)
    zeros = states.groupBy("dataset", "stusps").agg(
        F.bool_and(F.col("value") == 0.0).alias("all_zero")
    )
    return (
        grid.join(in_xw, "stusps", "left")
        .join(feeding, ["dataset", "stusps"], "left")
        .join(zeros, ["dataset", "stusps"], "left")
        .select(
            "dataset",
            "stusps",
            F.coalesce("in_crosswalk", F.lit(False)).alias("in_crosswalk"),
            F.coalesce("n_units", F.lit(0)).cast("bigint").alias("n_units"),
            "all_zero",
        )
    )


def irrigation_padding_misses(rates: DataFrame, crosswalk: DataFrame, datasets=IRRIGATION_SERIES) -> DataFrame:
    """Fact and crosswalk ids that differ only by a missing leading zero."""
    facts = (
        rates.where(F.col("dataset").isin(*datasets))
        .select("dataset", F.translate("huc12", '"', "").alias("fact_id"))
        .distinct()
        .withColumn("_k", pad_code("fact_id"))
    )
    xw = (
        crosswalk.groupBy(F.col("huc12").alias("crosswalk_id"))
        .agg(F.count("*").alias("n_crosswalk_rows"))
        .withColumn("_k", pad_code("crosswalk_id"))
    )
    return (
        facts.join(xw, "_k")
        .where(F.col("fact_id") != F.col("crosswalk_id"))
        .select("dataset", "fact_id", "crosswalk_id", "n_crosswalk_rows")
    )


# --- series files ------------------------------------------------------------------


def _lines(rates: DataFrame) -> DataFrame:
    return rates.groupBy("dataset", "source_row").agg(F.min("year").alias("year"), F.min("month").alias("month"))


def repeated_wide_lines(rates: DataFrame) -> DataFrame:
    """Months carried on two or more lines of a series, and whether the copies
    hold the same values for every unit."""
    repeated = (
        _lines(rates)
        .groupBy("dataset", "year", "month")
        .agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_list("source_row")).alias("source_rows"))
        .where(F.col("n_lines") >= 2)
    )
    # NULL and NaN compare equal to themselves: give each value a text key.
    key = F.when(F.col("rate").isNull(), F.lit("null")).otherwise(F.col("rate").cast("string"))
    cells = rates.select("dataset", "year", "month", "huc12", key.alias("_v")).join(
        repeated.select("dataset", "year", "month", "n_lines"), ["dataset", "year", "month"], "left_semi"
    )
    per_unit = cells.groupBy("dataset", "year", "month", "huc12").agg(
        F.count("*").alias("_n"), F.countDistinct("_v").alias("_d")
    )
    same = (
        per_unit.join(repeated.select("dataset", "year", "month", "n_lines"), ["dataset", "year", "month"])
        .groupBy("dataset", "year", "month")
        .agg(F.bool_and((F.col("_d") == 1) & (F.col("_n") == F.col("n_lines"))).alias("identical"))
    )
    return repeated.join(same, ["dataset", "year", "month"], "left").select(
        "dataset", "year", "month", "n_lines", "source_rows", F.coalesce("identical", F.lit(True)).alias("identical")
    )


def missing_months(rates: DataFrame) -> DataFrame:
    """Calendar months inside a series' span that no line holds."""
    present = rates.select("dataset", (F.col("year") * 12 + F.col("month") - 1).alias("m")).distinct()
    spans = present.groupBy("dataset").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    every = spans.select("dataset", F.explode(F.sequence("lo", "hi")).alias("m"))
    gaps = every.join(present, ["dataset", "m"], "left_anti")
    return gaps.select("dataset", F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month"))


def sentinel_mask_counts(rates: DataFrame) -> DataFrame:
    """Per (dataset, year): cells by kind (valid, empty, NaN, 999, 888)."""
    r = F.col("rate")
    return rates.groupBy("dataset", "year").agg(
        F.count("*").alias("n_cells"),
        _count_if(~is_missing_measure(r)).alias("n_valid"),
        _count_if(r.isNull()).alias("n_empty"),
        _count_if(F.isnan(r)).alias("n_nan"),
        _count_if(r == NO_DATA_CODES[0]).alias("n_999"),
        _count_if(r == NO_DATA_CODES[1]).alias("n_888"),
    )


def late_arrivals(rates: DataFrame, late_days: int = 90) -> DataFrame:
    """Per (dataset, year): cells, cells arriving over ``late_days`` after the
    first cell of their line, and the longest such delay in whole days.

    Cells are first counted per (line, arrival time) with map-side partial
    aggregation; the cells of a line arrive in a few deliveries, so only a
    few rows per line meet the per-line first arrival, however many cells a
    line holds.
    """
    arrivals = rates.groupBy("dataset", "source_row", "year", "loaded_at").agg(F.count("*").alias("_n"))
    first = arrivals.groupBy("dataset", "source_row").agg(F.min("loaded_at").alias("_first"))
    delay = F.col("loaded_at").cast("double") - F.col("_first").cast("double")
    late = delay > F.lit(late_days * 86400.0)
    return (
        arrivals.join(first, ["dataset", "source_row"])
        .groupBy("dataset", "year")
        .agg(
            F.sum("_n").alias("n_cells"),
            F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_late"),
            F.coalesce(F.max(F.when(late, F.floor(delay / 86400.0))), F.lit(0)).cast("bigint").alias("max_delay_days"),
        )
    )


def rate_cell_fault() -> Column:
    """The first validation rule that a rate cell fails, NULL when it passes all."""
    bare = F.trim(F.translate("huc12", '"', ""))
    r = F.col("rate")
    return (
        F.when(~bare.rlike(r"^[0-9]{11,12}$"), F.lit("bad_id"))
        .when(~F.coalesce(F.col("month").between(1, 12), F.lit(False)), F.lit("bad_month"))
        .when(r.isNull(), F.lit("empty"))
        .when(F.isnan(r), F.lit("nan"))
        .when(r.isin(*NO_DATA_CODES), F.lit("no_data_code"))
        .when(r < 0, F.lit("negative"))
    )


def quarantine_rate_cells(rates: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the rate cells that fail a rule to the Parquet table ``path``, each with its reason.

    Returns the valid cells, unchanged, and the table written. Together they
    hold every row of ``rates`` once.
    """
    fault = rate_cell_fault()
    faulty = rates.select("dataset", "source_row", "huc12", "year", "month", "rate", fault.alias("reason"))
    faulty.where(F.col("reason").isNotNull()).write.parquet(path)
    return rates.where(fault.isNull()), rates.sparkSession.read.parquet(path)


# --- ids -------------------------------------------------------------------------------


def huc12_id_normalization(rates: DataFrame, volumes: DataFrame) -> DataFrame:
    """Every distinct raw watershed id of the fact tables and its 12-digit form."""
    a = rates.select(F.col("huc12").alias("raw_id"), F.lit(True).alias("in_rates"), F.lit(False).alias("in_volumes"))
    b = volumes.select(F.col("huc12").alias("raw_id"), F.lit(False).alias("in_rates"), F.lit(True).alias("in_volumes"))
    ids = (
        a.unionByName(b)
        .where(F.col("raw_id").isNotNull())
        .groupBy("raw_id")
        .agg(F.bool_or("in_rates").alias("in_rates"), F.bool_or("in_volumes").alias("in_volumes"))
    )
    canon = canonical_huc12("raw_id")
    return ids.select("raw_id", canon.alias("huc12"), canon.isNotNull().alias("valid"), "in_rates", "in_volumes")


# --- facility volumes ------------------------------------------------------------------


def volume_code_escape(volumes: DataFrame) -> DataFrame:
    """Per (year, month): raw no-data volumes that a convert-then-mask pass keeps."""
    v = F.col("ps_cu_m3_mtot")
    rows = volumes.where(v.isin(*NO_DATA_CODES)).select(
        "year",
        "month",
        v.alias("v"),
        numeric_unit_id(F.col("huc12")).alias("unit"),
        volume_to_daily_rate(v, days_in_month("year", "month")).alias("mgd"),
    )
    return rows.groupBy("year", "month").agg(
        _count_if(F.col("v") == NO_DATA_CODES[0]).alias("n_999"),
        _count_if(F.col("v") == NO_DATA_CODES[1]).alias("n_888"),
        F.countDistinct("unit").alias("n_units"),
        F.sum("mgd").alias("escaped_mgd"),
    )


def shared_unit_months(volumes: DataFrame) -> DataFrame:
    """Unit months reported by two or more facility rows."""
    rows = volume_rows(volumes).where(F.col("rate").isNotNull())
    return (
        rows.groupBy("huc12", "year", "month")
        .agg(
            F.count("*").alias("n_rows"),
            F.countDistinct("facility_id").alias("n_facilities"),
            F.avg("rate").alias("mean_mgd"),
            F.sum("rate").alias("sum_mgd"),
        )
        .where(F.col("n_rows") >= 2)
    )


def facility_gaps(volumes: DataFrame) -> DataFrame:
    """Per facility: reporting span, months reported, gaps and missing volumes."""
    m = F.col("year") * 12 + F.col("month") - 1
    agg = volumes.groupBy("facility_id").agg(
        F.min(m).alias("lo"),
        F.max(m).alias("hi"),
        F.countDistinct(m).alias("n_months"),
        _count_if(is_missing_measure("ps_cu_m3_mtot")).alias("n_missing"),
    )
    return agg.select(
        "facility_id",
        F.floor(F.col("lo") / 12).cast("int").alias("first_year"),
        (F.col("lo") % 12 + 1).cast("int").alias("first_month"),
        F.floor(F.col("hi") / 12).cast("int").alias("last_year"),
        (F.col("hi") % 12 + 1).cast("int").alias("last_month"),
        "n_months",
        (F.col("hi") - F.col("lo") + 1 - F.col("n_months")).cast("bigint").alias("n_gaps"),
        "n_missing",
    )


def wsa_monthly_rates(volumes: DataFrame) -> DataFrame:
    """Per service area and month: summed facility rates, facilities, missing rows."""
    rows = service_area_rows(volumes)
    return rows.groupBy("wsa_agidf", "year", "month").agg(
        zero_sum("rate").alias("mgd"),
        F.countDistinct(F.when(F.col("rate").isNotNull(), F.col("facility_id"))).alias("n_facilities"),
        _count_if(F.col("rate").isNull()).alias("n_missing"),
    )


# --- plants and systems ---------------------------------------------------------------


def plant_repeated_rows(plants: DataFrame) -> DataFrame:
    """Plant rows occurring more than once (NULL equals NULL, NaN equals NaN)."""
    return (
        plants.groupBy(*plants.columns)
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= 2)
        .select("plant_id", "year", "county", "state", "n")
    )


def unmatched_plant_counties(plants: DataFrame, county_layer: DataFrame) -> DataFrame:
    """Plant rows whose county name matches no layer name exactly."""
    names = county_layer.select(F.col("name").alias("county")).distinct()
    loose = county_layer.select(F.lower(F.trim("name")).alias("_loose")).distinct().withColumn("near_match", F.lit(True))
    unmatched = plants.join(names, "county", "left_anti")
    grouped = unmatched.groupBy("county", "state").agg(
        F.count("*").alias("n_rows"), zero_sum(valid_measure("wd_mgd")).alias("wd_mgd_total")
    )
    return grouped.join(loose, F.lower(F.trim(grouped["county"])) == loose["_loose"], "left").select(
        "county", "state", "n_rows", "wd_mgd_total", F.coalesce("near_match", F.lit(False)).alias("near_match")
    )


def namesake_counties(county_layer: DataFrame) -> DataFrame:
    """County names held by two or more layer rows, with their states and ids."""
    return (
        county_layer.groupBy("name")
        .agg(
            F.count("*").alias("n_counties"),
            F.sort_array(F.collect_list("stusps")).alias("states"),
            F.sort_array(F.collect_list("county_geoid")).alias("geoids"),
        )
        .where(F.col("n_counties") >= 2)
    )


def _version_key():
    """Order of versions of a system-year: loaded_at, then pop, then per-capita,
    NULL and NaN lowest."""

    def rank(c):
        ok = F.col(c).isNotNull() & ~F.isnan(c)
        return F.when(ok, F.lit(1)).otherwise(F.lit(0)), F.when(ok, F.col(c))

    p_ok, p = rank("pop")
    e_ok, e = rank("est_per_capita")
    return F.struct(F.col("loaded_at"), p_ok, p, e_ok, e)


def latest_system_years(systems: DataFrame) -> DataFrame:
    """Current version of each (sys_id, year), values copied unchanged.

    ``max_by`` is a partial aggregate, so even a system with very many
    versions is reduced inside each task before the shuffle.
    """
    row = F.struct("pop", "est_per_capita", "loaded_at")
    agg = systems.groupBy("sys_id", "year").agg(
        F.max_by(row, _version_key()).alias("_r"), F.count("*").alias("n_versions")
    )
    return agg.select("sys_id", "year", "_r.pop", "_r.est_per_capita", "_r.loaded_at", "n_versions")


def system_revisions(systems: DataFrame) -> DataFrame:
    """System-years reported more than once: first and latest population."""
    agg = systems.groupBy("sys_id", "year").agg(
        F.count("*").alias("n_versions"),
        F.min_by("pop", _version_key()).alias("_first"),
        F.max_by("pop", _version_key()).alias("_latest"),
    )
    first, latest = valid_measure("_first"), valid_measure("_latest")
    return agg.where(F.col("n_versions") >= 2).select(
        "sys_id", "year", "n_versions", first.alias("first_pop"), latest.alias("latest_pop"), (latest - first).alias("pop_change")
    )


def system_demand(systems: DataFrame) -> DataFrame:
    """Per record: pop x per-capita in gallons and million gallons per day."""
    gpd = valid_measure("pop") * valid_measure("est_per_capita")
    return systems.select("sys_id", "year", "loaded_at", gpd.alias("demand_gpd"), (gpd / F.lit(1_000_000.0)).alias("demand_mgd"))


# --- layers -------------------------------------------------------------------------------


def layer_uniqueness_check(state_layer: DataFrame, county_layer: DataFrame) -> DataFrame:
    """Problems that make a layer unsafe to join results to; empty when valid."""
    dup_state = (
        state_layer.groupBy("stusps").agg(F.count("*").alias("n")).where("n >= 2")
        .select(F.lit("state").alias("layer"), F.lit("dup_id").alias("kind"), F.col("stusps").alias("key_text"), "n")
    )
    dup_county = (
        county_layer.groupBy("county_geoid").agg(F.count("*").alias("n")).where("n >= 2")
        .select(F.lit("county").alias("layer"), F.lit("dup_id").alias("kind"), F.col("county_geoid").alias("key_text"), "n")
    )
    dup_name = (
        county_layer.groupBy("stusps", "name").agg(F.count("*").alias("n")).where("n >= 2")
        .select(F.lit("county").alias("layer"), F.lit("dup_name").alias("kind"), F.concat_ws("|", "stusps", "name").alias("key_text"), "n")
    )
    no_state = county_layer.join(state_layer.select("stusps"), "stusps", "left_anti").select(
        F.lit("county").alias("layer"), F.lit("no_state").alias("kind"), F.col("county_geoid").alias("key_text"), F.lit(1).cast("bigint").alias("n")
    )
    return dup_state.unionByName(dup_county).unionByName(dup_name).unionByName(no_state)


def assert_layers_unique(state_layer: DataFrame, county_layer: DataFrame) -> None:
    """Raise ``ValueError`` when :func:`layer_uniqueness_check` finds a problem."""
    problems = layer_uniqueness_check(state_layer, county_layer)
    found = problems.count()
    if found:
        first = "; ".join(f"{p.layer}/{p.kind}/{p.key_text} x{p.n}" for p in problems.orderBy("layer", "kind", "key_text").take(20))
        raise ValueError(f"boundary layers are not unique, {found} problems, the first being: {first}")
