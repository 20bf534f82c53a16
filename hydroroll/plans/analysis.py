"""Analyses built on the conversion results: sector totals, ratios, rankings,
year-over-year change, reconciliations between conversions, and the size of
the known biases of the default formulas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroroll.functions.ids import normalize_unit_id, strip_quotes
from hydroroll.functions.masks import valid_measure
from hydroroll.functions.units import round_half_even, to_millions
from hydroroll.operators.aggregate import annual_volume, zero_sum
from hydroroll.operators.calendar import line_calendar
from hydroroll.operators.crosswalk import apportion, dense_grid
from hydroroll.plans.cells import IRRIGATION_SERIES, rate_cells
from hydroroll.sources.tables import stored


def _value_of(dataset: str) -> F.Column:
    return F.sum(F.when(F.col("dataset") == dataset, F.col("value")))


def _rate_of(dataset: str) -> F.Column:
    return F.sum(F.when(F.col("dataset") == dataset, F.col("wdmgd")))


# --- unit level ---------------------------------------------------------------------


def unit_annual_rates_first_month(rates: DataFrame, unit_id=None) -> DataFrame:
    """Annual volume and volume / 12 / first line's days, per unit and year."""
    unit_id = unit_id or (lambda c: strip_quotes(c, '"'))
    cells = rate_cells(rates, unit_id=unit_id)
    cal = line_calendar(cells)
    vol = annual_volume(cells, "huc12", "rate")
    return vol.join(cal.select("dataset", "year", "first_days", "denom_days"), ["dataset", "year"]).select(
        "dataset",
        "huc12",
        "year",
        "volume",
        (F.col("volume") / F.lit(12.0) / F.col("first_days")).alias("annual_rate"),
        "denom_days",
    )


def irrigation_first_month_bias(rates: DataFrame, datasets=IRRIGATION_SERIES) -> DataFrame:
    """Relative gap of the twelve-times-first-month divisor to the day-weighted mean."""
    src = rates.where(F.col("dataset").isin(*datasets))
    base = unit_annual_rates_first_month(src, unit_id=normalize_unit_id)
    weighted = F.col("volume") / F.col("denom_days")
    return base.select(
        "dataset",
        "huc12",
        "year",
        F.col("annual_rate").alias("reference"),
        weighted.alias("weighted"),
    ).withColumn("bias", F.when(F.col("weighted") != 0.0, F.col("reference") / F.col("weighted") - 1.0))


def gw_sw_total_consistency(rates: DataFrame) -> DataFrame:
    """Per unit and year: groundwater + surface water against the total series."""
    from hydroroll.plans.state import unit_annual_rates

    families = {"ir": ("ir_wd_gw", "ir_wd_sw", "ir_wd_tot"), "ps": ("ps_wd_gw", "ps_wd_sw", "ps_wd_tot")}
    wanted = [d for parts in families.values() for d in parts]
    annual = unit_annual_rates(rates.where(F.col("dataset").isin(*wanted)))
    fam = F.substring("dataset", 1, 2)
    part = F.element_at(F.split("dataset", "_"), -1)
    per = annual.groupBy(fam.alias("family"), "huc12", "year").agg(
        F.max(F.when(part == "gw", F.col("annual_rate"))).alias("gw"),
        F.max(F.when(part == "sw", F.col("annual_rate"))).alias("sw"),
        F.max(F.when(part == "tot", F.col("annual_rate"))).alias("tot"),
    )
    return per.where(F.col("tot").isNotNull()).withColumn(
        "diff", F.col("tot") - (F.coalesce("gw", F.lit(0.0)) + F.coalesce("sw", F.lit(0.0)))
    )


def unit_rate_quantiles(rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of unit annual rates.

    ``percentile_approx`` keeps a bounded sketch per group, so a series with
    millions of units still aggregates in fixed memory.
    """
    from hydroroll.plans.state import unit_annual_rates

    q = F.percentile_approx("annual_rate", [0.5, 0.9, 0.99], accuracy)
    agg = unit_annual_rates(rates).groupBy("dataset", "year").agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select("dataset", "year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def reporting_units_by_state(rates: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per series, year and crosswalk state: units with a positive share and a
    valid cell in that year."""
    cells = rate_cells(rates)
    used = cells.where(F.col("rate").isNotNull()).select("dataset", "huc12", "year").distinct()
    shares = crosswalk.where(F.col("frac2") > 0).select("huc12", "stusps").distinct()
    counts = used.join(shares, "huc12").groupBy("dataset", "year", "stusps").agg(F.countDistinct("huc12").alias("n_units"))
    periods = cells.select("dataset", "year").distinct()
    states = crosswalk.where(F.col("stusps").isNotNull()).select("stusps").distinct()
    return dense_grid(states, periods).join(counts, ["dataset", "year", "stusps"], "left").select(
        "dataset", "year", "stusps", F.coalesce("n_units", F.lit(0)).cast("bigint").alias("n_units")
    )


def state_mass_balance(rates: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per series and year: unit total, the part outside the crosswalk, the
    state total, and what unequal shares add or remove."""
    from hydroroll.plans.checks import _flag_outside
    from hydroroll.plans.state import unit_annual_rates

    annual = stored(unit_annual_rates(rates), "unit-rates")
    units = _flag_outside(annual, crosswalk).groupBy("dataset", "year").agg(
        zero_sum("annual_rate").alias("unit_total"),
        zero_sum(F.when(F.col("outside"), F.col("annual_rate"))).alias("outside_total"),
    )
    results = apportion(annual, crosswalk, "huc12", "stusps", "frac2", "annual_rate", periods=annual)
    states = results.groupBy("dataset", "year").agg(zero_sum("value").alias("state_total"))
    joined = units.join(states, ["dataset", "year"], "left").withColumn("state_total", F.coalesce("state_total", F.lit(0.0)))
    return joined.withColumn("share_effect", F.col("state_total") - (F.col("unit_total") - F.col("outside_total")))


# --- state results ----------------------------------------------------------------------


def state_sector_totals(state_results: DataFrame) -> DataFrame:
    """Per state and year: thermoelectric, irrigation and supply withdrawals."""
    te = F.sum(F.when(F.col("dataset").isin("te_wd_gw", "te_wd_sw"), F.col("value")))
    agg = state_results.groupBy("stusps", "year").agg(
        te.alias("te_wd"), _value_of("ir_wd_tot").alias("ir_wd"), _value_of("ps_wd_tot").alias("ps_wd")
    )
    parts = [F.col("te_wd"), F.col("ir_wd"), F.col("ps_wd")]
    total = F.when(F.coalesce(*parts).isNotNull(), sum(F.coalesce(p, F.lit(0.0)) for p in parts))
    return agg.withColumn("total", total)


def consumptive_use_ratio(state_results: DataFrame) -> DataFrame:
    """Consumed share of withdrawals per state and year (irrigation, thermoelectric)."""
    agg = (
        state_results.where(F.col("dataset").isin("ir_cu", "ir_wd_tot", "te_cu_gw", "te_cu_sw", "te_wd_gw", "te_wd_sw"))
        .groupBy("stusps", "year")
        .agg(*[_value_of(d).alias(d) for d in ("ir_cu", "ir_wd_tot", "te_cu_gw", "te_cu_sw", "te_wd_gw", "te_wd_sw")])
    )
    te_cu = F.col("te_cu_gw") + F.col("te_cu_sw")
    te_wd = F.col("te_wd_gw") + F.col("te_wd_sw")
    return agg.where(F.col("ir_wd_tot").isNotNull() | F.col("te_wd_gw").isNotNull()).select(
        "stusps",
        "year",
        F.when(F.col("ir_wd_tot") != 0.0, F.col("ir_cu") / F.col("ir_wd_tot")).alias("ir_ratio"),
        F.when(te_wd != 0.0, te_cu / te_wd).alias("te_ratio"),
    )


def state_top_withdrawals(state_results: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest states per series and year, with their share.

    The window is partitioned by (dataset, year); each partition holds one
    row per state, so its size is bounded by the number of states.
    """
    w = Window.partitionBy("dataset", "year")
    ranked = state_results.select(
        "dataset",
        "year",
        "stusps",
        "value",
        F.row_number().over(w.orderBy(F.desc("value"), F.asc("stusps"))).alias("rank"),
        F.sum("value").over(w).alias("_total"),
    )
    return ranked.where(F.col("rank") <= k).select(
        "dataset", "year", "rank", "stusps", "value", F.when(F.col("_total") != 0.0, F.col("value") / F.col("_total")).alias("share")
    )


def state_year_change(state_results: DataFrame) -> DataFrame:
    """Change of each state's value from the previous calendar year.

    One pass with ``lag`` over (dataset, state) windows; each window holds
    one row per year, so its size is bounded by the number of years. The
    previous row counts only when it is exactly the year before.
    """
    w = Window.partitionBy("dataset", "stusps").orderBy("year")
    lagged = state_results.select(
        "dataset", "stusps", "year", "value",
        F.lag("year").over(w).alias("_py"), F.lag("value").over(w).alias("_pv"),
    )
    joined = lagged.withColumn("prev", F.when(F.col("_py") == F.col("year") - 1, F.col("_pv")))
    change = F.col("value") - F.col("prev")
    return joined.select(
        "dataset", "stusps", "year", "value", "prev", change.alias("change"),
        F.when(F.col("prev") != 0.0, change / F.col("prev")).alias("pct"),
    )


def state_change_drivers(rates: DataFrame, crosswalk: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` watersheds that changed a state's value most since the year before.

    (dataset, stusps, year, rank, huc12, change, state_change), for years whose
    series has lines in both. A unit's rate enters its own year as it is and
    the next year negated, so one sum gives the change, also for units that
    only one of the years has. Only the ``k`` largest changes of each task are
    shuffled for the ranking.
    """
    from hydroroll.plans.state import unit_annual_rates

    annual = stored(unit_annual_rates(rates), "unit-rates")
    years = annual.select("dataset", "year").distinct()
    both = years.join(years.withColumn("year", F.col("year") + 1), ["dataset", "year"])
    steps = F.inline(F.array(F.struct("year", F.col("annual_rate").alias("step")), F.struct((F.col("year") + 1).alias("year"), (-F.col("annual_rate")).alias("step"))))
    steps = annual.where("annual_rate <> 0").select("dataset", "huc12", steps).groupBy("dataset", "huc12", "year").agg(F.sum("step").alias("step"))
    shares = crosswalk.groupBy("huc12", "stusps").agg(zero_sum("frac2").alias("share"))
    changes = steps.join(both, ["dataset", "year"]).join(shares, "huc12").select(
        "dataset", "stusps", "year", "huc12", round_half_even(F.col("step") * F.col("share"), 8).alias("change")
    )
    changes = stored(changes.where("change <> 0"), "unit-changes")
    keys = ["dataset", "stusps", "year"]
    order = Window.partitionBy(*keys).orderBy(F.desc(F.abs("change")), "huc12")
    top = changes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    totals = changes.groupBy(*keys).agg(round_half_even(F.sum("change"), 8).alias("state_change"))
    return top.join(totals, keys).select(*keys, "rank", "huc12", "change", "state_change")


# --- county results ----------------------------------------------------------------------


def county_namesake_inflation(plants: DataFrame, county_layer: DataFrame) -> DataFrame:
    """Name-only against state-and-name thermoelectric withdrawals."""
    from hydroroll.plans.county import county_thermoelectric, county_thermoelectric_corrected

    default = county_thermoelectric(plants, county_layer).select("county", "year", F.col("wdmgd").alias("default_wd"))
    corrected = county_thermoelectric_corrected(plants, county_layer).groupBy("county", "year").agg(F.sum("wdmgd").alias("corrected_wd"))
    names = county_layer.groupBy(F.col("name").alias("county")).agg(F.count("*").alias("n_namesakes"))
    joined = default.join(corrected, ["county", "year"], "left").join(names, "county", "left")
    cw = F.coalesce("corrected_wd", F.lit(0.0))
    return joined.select(
        "county", "year", "default_wd", cw.alias("corrected_wd"),
        F.coalesce("n_namesakes", F.lit(0)).cast("bigint").alias("n_namesakes"),
        F.when(cw != 0.0, F.col("default_wd") / cw).alias("factor"),
    )


def supply_consumption_overcount(volumes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Default county supply consumption against the weighted annual mean."""
    from hydroroll.plans.county import county_supply_consumption, county_supply_consumption_corrected

    corrected = county_supply_consumption_corrected(volumes, crosswalk).select("state", "county", "year", F.col("cumgd").alias("corrected"))
    reported = county_supply_consumption(volumes, crosswalk).select("state", "county", "year", F.col("cumgd").alias("reported"))
    joined = corrected.join(reported, ["state", "county", "year"], "left")
    return joined.select(
        "state", "county", "year", "corrected", "reported",
        F.when(F.col("corrected") != 0.0, F.col("reported") / F.col("corrected")).alias("ratio"),
    )


def county_total_withdrawals(
    plants: DataFrame,
    systems: DataFrame,
    rates: DataFrame,
    wsa_crosswalk: DataFrame,
    irrigation_crosswalk: DataFrame,
    county_layer: DataFrame,
    state_layer: DataFrame,
) -> DataFrame:
    """Per county id and year: thermoelectric, supply and irrigation withdrawals.

    The parts are stacked and summed by key instead of full outer joins, so
    each key is shuffled once.
    """
    from hydroroll.plans.county import (
        county_irrigation_corrected,
        county_supply_withdrawal_corrected,
        county_thermoelectric_corrected,
    )

    null = F.lit(None).cast("double")
    te = county_thermoelectric_corrected(plants, county_layer).select("county_geoid", "year", F.col("wdmgd").alias("te"), null.alias("ps"), null.alias("ir"))
    ids = county_layer.join(state_layer.select("stusps", F.col("state_name").alias("state")), "stusps").select(
        "county_geoid", F.col("name").alias("county"), "state"
    )
    ps = county_supply_withdrawal_corrected(systems, wsa_crosswalk).join(ids, ["state", "county"]).select(
        "county_geoid", "year", null.alias("te"), F.col("wdgpd").alias("ps"), null.alias("ir")
    )
    ir = county_irrigation_corrected(rates, irrigation_crosswalk, datasets=("ir_wd_tot",)).select(
        "county_geoid", "year", null.alias("te"), null.alias("ps"), F.col("wdmgd").alias("ir")
    )
    agg = te.unionByName(ps).unionByName(ir).groupBy("county_geoid", "year").agg(
        F.sum("te").alias("te"), F.sum("ps").alias("ps"), F.sum("ir").alias("ir")
    )
    parts = [F.col("te"), F.col("ps"), F.col("ir")]
    return agg.withColumn("total", sum(F.coalesce(p, F.lit(0.0)) for p in parts))


def irrigation_state_county_reconciliation(rates: DataFrame, state_crosswalk: DataFrame, irrigation_crosswalk: DataFrame, county_layer: DataFrame) -> DataFrame:
    """State irrigation totals against the corrected county totals of the state."""
    from hydroroll.plans.county import county_irrigation_corrected
    from hydroroll.plans.state import state_annual_from_rates

    ir = rates.where(F.col("dataset") == "ir_wd_tot")
    null = F.lit(None).cast("double")
    states = state_annual_from_rates(ir, state_crosswalk).select("stusps", "year", F.col("value").alias("s"), null.alias("c"))
    counties = (
        county_irrigation_corrected(ir, irrigation_crosswalk, datasets=("ir_wd_tot",))
        .join(county_layer.select("county_geoid", "stusps"), "county_geoid")
        .select("stusps", "year", null.alias("s"), F.col("wdmgd").alias("c"))
    )
    agg = states.unionByName(counties).groupBy("stusps", "year").agg(F.sum("s").alias("state_value"), F.sum("c").alias("county_value"))
    return agg.withColumn("diff", F.col("state_value") - F.col("county_value"))


def state_groundwater_share(state_results: DataFrame) -> DataFrame:
    """Groundwater share of irrigation and public-supply withdrawals per state
    and year: gw / (gw + sw), NULL when a part is absent or the sum is 0.0."""
    fam = F.substring("dataset", 1, 2)
    part = F.element_at(F.split("dataset", "_"), -1)
    agg = (
        state_results.where(F.col("dataset").isin("ir_wd_gw", "ir_wd_sw", "ps_wd_gw", "ps_wd_sw"))
        .groupBy(fam.alias("family"), "stusps", "year")
        .agg(
            F.sum(F.when(part == "gw", F.col("value"))).alias("gw"),
            F.sum(F.when(part == "sw", F.col("value"))).alias("sw"),
        )
    )
    total = F.col("gw") + F.col("sw")
    return agg.withColumn("gw_share", F.when(total != 0.0, F.col("gw") / total))


def county_irrigation_consumed_share(irrigation_results: DataFrame) -> DataFrame:
    """Consumed share of irrigation withdrawals per county and year from the
    county irrigation results: ir_cu / ir_wd_tot, NULL when either is absent
    or the withdrawal is 0.0."""
    agg = irrigation_results.groupBy("county_geoid", "county", "year").agg(
        _rate_of("ir_cu").alias("cu"),
        _rate_of("ir_wd_tot").alias("wd"),
    )
    return agg.withColumn("ratio", F.when(F.col("wd") != 0.0, F.col("cu") / F.col("wd")))


def county_irrigation_gw_share(rates: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Groundwater and surface-water irrigation withdrawals per county and
    year, and the groundwater share, NULL when both are 0.0."""
    from hydroroll.plans.county import county_irrigation_corrected

    results = county_irrigation_corrected(rates, crosswalk, datasets=("ir_wd_gw", "ir_wd_sw"))
    agg = results.groupBy("county_geoid", "county", "year").agg(
        F.coalesce(_rate_of("ir_wd_gw"), F.lit(0.0)).alias("gw"), F.coalesce(_rate_of("ir_wd_sw"), F.lit(0.0)).alias("sw")
    )
    total = F.col("gw") + F.col("sw")
    return agg.withColumn("gw_share", F.when(total != 0.0, F.col("gw") / total))


def county_total_consumption(
    plants: DataFrame,
    volumes: DataFrame,
    rates: DataFrame,
    wsa_crosswalk: DataFrame,
    irrigation_crosswalk: DataFrame,
    county_layer: DataFrame,
    state_layer: DataFrame,
) -> DataFrame:
    """Per county id and year: thermoelectric, supply and irrigation
    consumptive use from the corrected county results, and their total.

    Supply rows are keyed by state name and county name and take the id of
    the layer county with that name in the layer state of that name; rows
    matching none drop. Parts are stacked and summed by key (one shuffle).
    """
    from hydroroll.plans.county import (
        county_irrigation_corrected,
        county_supply_consumption_corrected,
        county_thermoelectric_corrected,
    )

    null = F.lit(None).cast("double")
    te = county_thermoelectric_corrected(plants, county_layer).select("county_geoid", "year", F.col("cumgd").alias("te"), null.alias("ps"), null.alias("ir"))
    ids = county_layer.join(state_layer.select("stusps", F.col("state_name").alias("state")), "stusps").select(
        "county_geoid", F.col("name").alias("county"), "state"
    )
    ps = county_supply_consumption_corrected(volumes, wsa_crosswalk).join(ids, ["state", "county"]).select(
        "county_geoid", "year", null.alias("te"), F.col("cumgd").alias("ps"), null.alias("ir")
    )
    ir = county_irrigation_corrected(rates, irrigation_crosswalk, datasets=("ir_cu",)).select(
        "county_geoid", "year", null.alias("te"), null.alias("ps"), F.col("wdmgd").alias("ir")
    )
    agg = te.unionByName(ps).unionByName(ir).groupBy("county_geoid", "year").agg(
        F.sum("te").alias("te"), F.sum("ps").alias("ps"), F.sum("ir").alias("ir")
    )
    return agg.withColumn("total", sum(F.coalesce(c, F.lit(0.0)) for c in (F.col("te"), F.col("ps"), F.col("ir"))))


def unit_rate_trend(rates: DataFrame) -> DataFrame:
    """Least-squares trend of each unit's annual rate over its years, per
    series: slope in mgd per year, intercept at year 0, and the number of
    years. A unit with a single year, or with no spread in years, has a NULL
    slope. Plain aggregates, so each unit reduces map-side."""
    from hydroroll.plans.state import unit_annual_rates

    annual = unit_annual_rates(rates).withColumn("x", F.col("year").cast("double"))
    return annual.groupBy("dataset", "huc12").agg(
        F.count("*").alias("n_years"),
        F.regr_slope("annual_rate", "x").alias("slope"),
        F.regr_intercept("annual_rate", "x").alias("intercept"),
        F.avg("annual_rate").alias("mean_rate"),
    )


def county_supply_per_capita(systems: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """People served, withdrawal (mgd) and gallons per person and day, per state, county and year.

    The latest version of each system record counts; those without a valid
    population or per-capita use are left out of both sums, so the ratio is
    an average of per-capita use weighted by people.
    """
    from hydroroll.plans.checks import latest_system_years

    latest = latest_system_years(systems).select(
        F.col("sys_id").alias("wsa_agidf"), "year", valid_measure("pop").alias("pop"), valid_measure("est_per_capita").alias("use")
    )
    links = crosswalk.where("fraction is not null").select("wsa_agidf", F.col("state_name").alias("state"), F.col("name").alias("county"), "fraction")
    people = F.col("pop") * F.col("fraction")
    sums = latest.dropna(subset=["pop", "use"]).join(links, "wsa_agidf").groupBy("state", "county", "year").agg(
        F.sum(people).alias("pop_served"), to_millions(F.sum(people * F.col("use"))).alias("wd_mgd")
    )
    per_person = F.when(F.col("pop_served") != 0, F.col("wd_mgd") * 1e6 / F.col("pop_served"))
    return sums.withColumn("gallons_per_person", per_person)


#: Series that add up to all withdrawals, and with the facility volumes to all consumption.
WITHDRAWALS = ("te_wd_gw", "te_wd_sw", "ir_wd_tot", "ps_wd_tot")
CONSUMPTION = ("te_cu_gw", "te_cu_sw", "ir_cu")


def basin_water_budget(rates: DataFrame, volumes: DataFrame) -> DataFrame:
    """Withdrawal, consumption and return flow (mgd) per basin and year.

    Watershed codes nest: the first 2, 4, ... 12 digits of a unit's id name
    its basins. Units are summed over the series first, so that only one row
    per unit and year is copied to the six levels.
    """
    from hydroroll.plans.state import unit_annual_rates, unit_annual_rates_from_volumes

    columns = ("dataset", "huc12", "year", "annual_rate")
    supply, _ = unit_annual_rates_from_volumes(volumes, corrected=True)
    annual = unit_annual_rates(rates.where(F.col("dataset").isin(*WITHDRAWALS, *CONSUMPTION))).select(*columns).unionByName(supply.select(*columns))
    withdrawn = F.col("dataset").isin(*WITHDRAWALS)
    units = annual.where(F.col("huc12").rlike("^[0-9]{12}$")).groupBy("huc12", "year").agg(
        zero_sum(F.when(withdrawn, F.col("annual_rate"))).alias("w"), zero_sum(F.when(~withdrawn, F.col("annual_rate"))).alias("c")
    )
    levels = units.withColumn("level", F.explode(F.array(*map(F.lit, range(2, 13, 2)))))
    budget = levels.groupBy("level", F.substring("huc12", F.lit(1), F.col("level")).alias("basin"), "year").agg(
        F.count("*").alias("n_units"), F.sum("w").alias("withdrawal"), F.sum("c").alias("consumption")
    )
    return budget.withColumn("return_flow", round_half_even(F.col("withdrawal") - F.col("consumption")))
