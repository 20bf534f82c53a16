"""Ready-to-run jobs: each takes a Spark session and a folder of Parquet
tables (``<name>.parquet``) and returns the job's result as a DataFrame.

They read whole tables and leave execution to Spark; call an action
(``write``, ``collect``) on the result to run them. The conversions that
also write reports and map layers are in :mod:`hydroroll.plans.runs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroroll.plans import analysis, checks, county, export, plants, shapes, state, supply
from hydroroll.session import new_work_path
from hydroroll.sources.io import write_report_text
from hydroroll.sources.tables import Tables, stored, table_path


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# --- state conversion ---------------------------------------------------------


def unit_annual_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Day-weighted annual mean of every unit, series and year."""
    return state.unit_annual_rates(_t(spark, folder).watershed_rates)


def unit_annual_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Annual million gallons per unit, series and year, and valid cell count."""
    return state.unit_annual_volumes(_t(spark, folder).watershed_rates)


def dataset_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Per (dataset, year): lines, months, day denominator, first line's month."""
    return state.dataset_calendar(_t(spark, folder).watershed_rates)


def state_annual_from_rates(spark: SparkSession, folder: str) -> DataFrame:
    """(dataset, stusps, year, value) for every rate series."""
    t = _t(spark, folder)
    return state.state_annual_from_rates(t.watershed_rates, t.state_crosswalk)


def state_annual_from_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """(dataset='ps_cu', stusps, year, value) from monthly facility volumes."""
    t = _t(spark, folder)
    return state.state_annual_from_volumes(t.supply_volumes, t.state_crosswalk)


def state_annual_from_volumes_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """State volume series with no-data volumes removed before conversion."""
    t = _t(spark, folder)
    return state.state_annual_from_volumes(t.supply_volumes, t.state_crosswalk, corrected=True)


def volume_unit_monthly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily rate per unit and month over the facilities reporting it."""
    return state.volume_unit_monthly_rates(_t(spark, folder).supply_volumes)


def state_results(spark: SparkSession, folder: str) -> DataFrame:
    """All twelve state datasets, long."""
    t = _t(spark, folder)
    return state.state_results(t.watershed_rates, t.supply_volumes, t.state_crosswalk)


def state_annual_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (dataset, stusps), ``year<Y>`` columns, in key order."""
    return state.state_annual_report(state_results(spark, folder))


def state_map_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Every layer state for every (dataset, year) of the results, with its value, NULL where the state has no result in the dataset."""
    return state.state_map_layer(stored(state_results(spark, folder), "state-results"), _t(spark, folder).state_layer)


def state_monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mgd per state and series, repeated lines of a month averaged."""
    t = _t(spark, folder)
    return state.state_monthly_profile(t.watershed_rates, t.state_crosswalk)


# --- county conversion --------------------------------------------------------


def county_thermoelectric(spark: SparkSession, folder: str) -> DataFrame:
    """(county, year, state, cumgd, wdmgd) matching plants to counties by name."""
    t = _t(spark, folder)
    return county.county_thermoelectric(t.plant_years, t.county_layer)


def county_thermoelectric_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """(county_geoid, county, state, year, cumgd, wdmgd), matching on state and name."""
    t = _t(spark, folder)
    return county.county_thermoelectric_corrected(t.plant_years, t.county_layer)


def county_thermoelectric_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per county name: ``cumgd<Y>`` then ``wdmgd<Y>``; state dropped."""
    return county.county_thermoelectric_report(county_thermoelectric(spark, folder))


def county_supply_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """(county, year, state, wdgpd): population demand apportioned by share, grouped by county name alone; state is the smallest joined state name."""
    t = _t(spark, folder)
    return county.county_supply_withdrawal(t.system_years, t.wsa_county_crosswalk)


def county_supply_withdrawal_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """(state, county, year, wdgpd) grouped by state name and county name."""
    t = _t(spark, folder)
    return county.county_supply_withdrawal_corrected(t.system_years, t.wsa_county_crosswalk)


def county_supply_withdrawal_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (county, state), ``wdgpd_<Y>`` columns."""
    return county.county_supply_withdrawal_report(county_supply_withdrawal(spark, folder))


def county_supply_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """(county, year, state, cumgd): monthly daily rates added over the year, copied whole to every county of the area, then divided by 1e6."""
    t = _t(spark, folder)
    return county.county_supply_consumption(t.supply_volumes, t.wsa_county_crosswalk)


def county_supply_consumption_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """(state, county, year, cumgd): annual area rate x share, summed."""
    t = _t(spark, folder)
    return county.county_supply_consumption_corrected(t.supply_volumes, t.wsa_county_crosswalk)


def county_supply_consumption_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (county, state), ``cumgd<Y>`` columns."""
    return county.county_supply_consumption_report(county_supply_consumption(spark, folder))


def county_irrigation(spark: SparkSession, folder: str) -> DataFrame:
    """(dataset, county_geoid, county, year, wdmgd) with unpadded ids and the twelve-times-first-month divisor."""
    t = _t(spark, folder)
    return county.county_irrigation(t.watershed_rates, t.irrigation_crosswalk)


def county_irrigation_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`county_irrigation` with padded ids and the day-weighted mean."""
    t = _t(spark, folder)
    return county.county_irrigation_corrected(t.watershed_rates, t.irrigation_crosswalk)


def county_irrigation_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (dataset, county_geoid, county), ``wdmgd<Y>`` columns (the consumption series keeps the ``wdmgd`` prefix)."""
    return county.county_irrigation_report(county_irrigation(spark, folder))


def county_results(spark: SparkSession, folder: str) -> DataFrame:
    """All five county datasets, one row per result and measure."""
    t = _t(spark, folder)
    return county.county_results_long(
        t.plant_years, t.system_years, t.supply_volumes, t.watershed_rates, t.wsa_county_crosswalk, t.irrigation_crosswalk, t.county_layer
    )


def county_map_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Every layer county, per dataset, with every result of its name."""
    return county.county_map_layer(county_results(spark, folder), _t(spark, folder).county_layer)


def irrigation_weights_long(spark: SparkSession, folder: str) -> DataFrame:
    """(huc12, county_geoid, county_name, year, frac_area): one row per input row and year; exact no-data codes become 0.0, NULL stays NULL."""
    return county.irrigation_weights_long(_t(spark, folder).irrigation_crosswalk)


# --- checks -------------------------------------------------------------------


def state_crosswalk_weight_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per watershed: rows, states, share sum, NULL shares and an ``off`` flag."""
    return checks.state_crosswalk_weight_sums(_t(spark, folder).state_crosswalk)


def irrigation_weight_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per watershed and year: counties, share sum with codes as 0.0, counts."""
    return checks.irrigation_weight_sums(_t(spark, folder).irrigation_crosswalk)


def wsa_weight_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per service area: rows, counties, share sum, NULL shares, ``off`` flag."""
    return checks.wsa_weight_sums(_t(spark, folder).wsa_county_crosswalk)


def units_outside_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Per (dataset, year): units, units outside the crosswalk, and their rates."""
    t = _t(spark, folder)
    return checks.units_outside_crosswalk(t.watershed_rates, t.state_crosswalk)


def state_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per layer state and series: in the crosswalk?, feeding units, all zero?"""
    t = _t(spark, folder)
    return checks.state_coverage(t.watershed_rates, t.state_crosswalk, t.state_layer)


def irrigation_padding_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Fact and crosswalk ids that differ only by a missing leading zero."""
    t = _t(spark, folder)
    return checks.irrigation_padding_misses(t.watershed_rates, t.irrigation_crosswalk)


def repeated_wide_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Months carried on two or more lines of a series, and whether the copies hold the same values for every unit."""
    return checks.repeated_wide_lines(_t(spark, folder).watershed_rates)


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar months inside a series' span that no line holds."""
    return checks.missing_months(_t(spark, folder).watershed_rates)


def sentinel_mask_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (dataset, year): cells by kind (valid, empty, NaN, 999, 888)."""
    return checks.sentinel_mask_counts(_t(spark, folder).watershed_rates)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per (dataset, year): cells, cells arriving over ``late_days`` after the first cell of their line, and the longest such delay in whole days."""
    return checks.late_arrivals(_t(spark, folder).watershed_rates)


def rate_cell_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rate cells that fail a validation rule, with the first rule failed."""
    _, quarantined = checks.quarantine_rate_cells(_t(spark, folder).watershed_rates, new_work_path(spark, "quarantine"))
    return quarantined


def huc12_id_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw watershed id of the fact tables and its 12-digit form."""
    t = _t(spark, folder)
    return checks.huc12_id_normalization(t.watershed_rates, t.supply_volumes)


def volume_code_escape(spark: SparkSession, folder: str) -> DataFrame:
    """Per (year, month): raw no-data volumes that a convert-then-mask pass keeps."""
    return checks.volume_code_escape(_t(spark, folder).supply_volumes)


def shared_unit_months(spark: SparkSession, folder: str) -> DataFrame:
    """Unit months reported by two or more facility rows."""
    return checks.shared_unit_months(_t(spark, folder).supply_volumes)


def facility_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per facility: reporting span, months reported, gaps and missing volumes."""
    return checks.facility_gaps(_t(spark, folder).supply_volumes)


def wsa_monthly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per service area and month: summed facility rates, facilities, missing rows."""
    return checks.wsa_monthly_rates(_t(spark, folder).supply_volumes)


def plant_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Plant rows occurring more than once (NULL equals NULL, NaN equals NaN)."""
    return checks.plant_repeated_rows(_t(spark, folder).plant_years)


def unmatched_plant_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Plant rows whose county name matches no layer name exactly."""
    t = _t(spark, folder)
    return checks.unmatched_plant_counties(t.plant_years, t.county_layer)


def namesake_counties(spark: SparkSession, folder: str) -> DataFrame:
    """County names held by two or more layer rows, with their states and ids."""
    return checks.namesake_counties(_t(spark, folder).county_layer)


def latest_system_years(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each (sys_id, year), values copied unchanged."""
    return checks.latest_system_years(_t(spark, folder).system_years)


def system_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """System-years reported more than once: first and latest population."""
    return checks.system_revisions(_t(spark, folder).system_years)


def system_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: pop x per-capita in gallons and million gallons per day."""
    return checks.system_demand(_t(spark, folder).system_years)


def layer_uniqueness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems that make a layer unsafe to join results to; empty when valid."""
    t = _t(spark, folder)
    return checks.layer_uniqueness_check(t.state_layer, t.county_layer)


# --- analyses -----------------------------------------------------------------


def unit_annual_rates_first_month(spark: SparkSession, folder: str) -> DataFrame:
    """Annual volume and volume / 12 / first line's days, per unit and year."""
    return analysis.unit_annual_rates_first_month(_t(spark, folder).watershed_rates).drop("denom_days")


def irrigation_first_month_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Relative gap of the twelve-times-first-month divisor to the day-weighted mean."""
    return analysis.irrigation_first_month_bias(_t(spark, folder).watershed_rates)


def gw_sw_total_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit and year: groundwater + surface water against the total series."""
    return analysis.gw_sw_total_consistency(_t(spark, folder).watershed_rates)


def unit_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of unit annual rates."""
    return analysis.unit_rate_quantiles(_t(spark, folder).watershed_rates)


def reporting_units_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, year and crosswalk state: units with a positive share and a valid cell in that year."""
    t = _t(spark, folder)
    return analysis.reporting_units_by_state(t.watershed_rates, t.state_crosswalk)


def state_mass_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and year: unit total, the part outside the crosswalk, the state total, and what unequal shares add or remove."""
    t = _t(spark, folder)
    return analysis.state_mass_balance(t.watershed_rates, t.state_crosswalk)


def state_sector_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and year: thermoelectric, irrigation and supply withdrawals."""
    return analysis.state_sector_totals(state_annual_from_rates(spark, folder))


def consumptive_use_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Consumed share of withdrawals per state and year (irrigation, thermoelectric)."""
    return analysis.consumptive_use_ratio(state_annual_from_rates(spark, folder))


def state_top_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` largest states per series and year, with their share."""
    return analysis.state_top_withdrawals(state_results(spark, folder))


def state_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each state's value from the previous calendar year."""
    return analysis.state_year_change(state_results(spark, folder))


def county_namesake_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Name-only against state-and-name thermoelectric withdrawals."""
    t = _t(spark, folder)
    return analysis.county_namesake_inflation(t.plant_years, t.county_layer)


def supply_consumption_overcount(spark: SparkSession, folder: str) -> DataFrame:
    """Default county supply consumption against the weighted annual mean."""
    t = _t(spark, folder)
    return analysis.supply_consumption_overcount(t.supply_volumes, t.wsa_county_crosswalk)


def county_total_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Per county id and year: thermoelectric, supply and irrigation withdrawals."""
    t = _t(spark, folder)
    return analysis.county_total_withdrawals(
        t.plant_years, t.system_years, t.watershed_rates, t.wsa_county_crosswalk, t.irrigation_crosswalk, t.county_layer, t.state_layer
    )


def irrigation_state_county_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """State irrigation totals against the corrected county totals of the state."""
    t = _t(spark, folder)
    return analysis.irrigation_state_county_reconciliation(t.watershed_rates, t.state_crosswalk, t.irrigation_crosswalk, t.county_layer)


# --- whole conversions ----------------------------------------------------------


def state_conversion_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All twelve state datasets, with their reports and layers written to
    ``out_dir``, or to a new folder of the shared work folder. Restartable."""
    from hydroroll.plans.runs import convert_states

    return convert_states(spark, folder, out_dir or new_work_path(spark, "state-conversion"))


def county_conversion_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All five county datasets, with their reports and layers written to
    ``out_dir``, or to a new folder of the shared work folder. Restartable."""
    from hydroroll.plans.runs import convert_counties

    return convert_counties(spark, folder, out_dir or new_work_path(spark, "county-conversion"))


# --- exports ----------------------------------------------------------------------


def unit_matrix_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(dataset, year, cells): the unit annual rates of every series as a year-by-unit matrix of any width.

    ``cells`` holds (column, value) pairs. The tables ``matrix``, ``header`` and
    ``rows`` are written to ``out_dir`` (default: a new folder).
    """
    annual = stored(unit_annual_rates(spark, folder), "unit-rates")
    matrix, _, rows = export.write_matrix(annual, "dataset", "year", "huc12", "annual_rate", out_dir or new_work_path(spark, "unit-matrix"))
    return matrix.join(rows, ["dataset", "row"]).select("dataset", "year", "cells")


def unit_series_transpose(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(dataset, huc12, position, rates): the month-by-unit matrix of each rate series on its side.

    The matrix is written like that of `unit_matrix_export`, with a row per line
    of the series. The result is turned back and checked against it.
    """
    cells = _t(spark, folder).watershed_rates.select("dataset", "source_row", "huc12", "rate")
    matrix, header, rows = export.write_matrix(cells, "dataset", "source_row", "huc12", "rate", out_dir or new_work_path(spark, "line-matrix"))
    series = stored(export.series_of_units(matrix, header, rows, "dataset", "huc12", "rates"), "unit-series")
    export.check_transposed(series, matrix, "dataset", "rates")
    return series


def state_groundwater_share(spark: SparkSession, folder: str) -> DataFrame:
    """Groundwater share of irrigation and public-supply withdrawals per state and year: gw / (gw + sw), NULL when a part is absent or the sum is 0.0."""
    return analysis.state_groundwater_share(state_annual_from_rates(spark, folder))


def county_irrigation_consumed_share(spark: SparkSession, folder: str) -> DataFrame:
    """Consumed share of irrigation withdrawals per county and year from the county irrigation results: ir_cu / ir_wd_tot, NULL when either is absent or the withdrawal is 0.0."""
    return analysis.county_irrigation_consumed_share(county_irrigation_corrected(spark, folder))


def county_total_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Per county id and year: thermoelectric, supply and irrigation consumptive use from the corrected county results, and their total."""
    t = _t(spark, folder)
    return analysis.county_total_consumption(
        t.plant_years, t.supply_volumes, t.watershed_rates, t.wsa_county_crosswalk, t.irrigation_crosswalk, t.county_layer, t.state_layer
    )


def unit_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of each unit's annual rate over its years, per series: slope in mgd per year, intercept at year 0, and the number of years."""
    return analysis.unit_rate_trend(_t(spark, folder).watershed_rates)


def county_supply_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """People served by public supply, and daily withdrawal per person, per county and year."""
    t = _t(spark, folder)
    return analysis.county_supply_per_capita(t.system_years, t.wsa_county_crosswalk)


def basin_water_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Withdrawal, consumption and return flow per river basin and year, at six levels from regions to single watersheds."""
    t = _t(spark, folder)
    return analysis.basin_water_budget(t.watershed_rates, t.supply_volumes)


def county_irrigation_gw_share(spark: SparkSession, folder: str) -> DataFrame:
    """Groundwater share of irrigation withdrawals per county and year."""
    t = _t(spark, folder)
    return analysis.county_irrigation_gw_share(t.watershed_rates, t.irrigation_crosswalk)


def unit_monthly_series_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit's rate in every month of its series, missing ones estimated."""
    return state.filled_monthly_series(_t(spark, folder).watershed_rates)


def state_report_text(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(dataset, line, text): the state reports as text, the same on every run.

    Each is also written as a file, under ``out_dir`` (default: a new folder).
    """
    t = _t(spark, folder)
    results = stored(state.steady_state_results(t.watershed_rates, t.supply_volumes, t.state_crosswalk), "state-results")
    lines = state.report_lines(results)
    write_report_text(lines, out_dir or new_work_path(spark, "report-text"))
    return lines


def state_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten watersheds that changed each state's value most since the year before, per series."""
    t = _t(spark, folder)
    return analysis.state_change_drivers(t.watershed_rates, t.state_crosswalk)


def supply_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Public-supply water by the state it is taken from and the state that uses it, per year."""
    t = _t(spark, folder)
    return supply.supply_transfers(t.supply_volumes, t.state_crosswalk, t.wsa_county_crosswalk, t.county_layer)


def source_water_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """People who depend on each watershed for their public supply, and those with no other source, per year."""
    t = _t(spark, folder)
    return supply.source_water_dependence(t.supply_volumes, t.system_years)


def plant_county_repair(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each power plant's county, settled from all its records.

    The plants are written with these counties as the table ``plant_years`` of
    ``out_dir`` (default: a new folder), for the county conversion to read.
    """
    t = _t(spark, folder)
    settled = stored(plants.settled_counties(t.plant_years, t.county_layer), "plant-counties")
    mended = plants.with_settled_counties(t.plant_years, settled, t.county_layer)
    mended.write.parquet(table_path(out_dir or new_work_path(spark, "mended-plants"), "plant_years"))
    return settled


# --- boundary shapes ------------------------------------------------------------------


def state_crosswalk_from_shapes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Shares of each watershed in each state by area, beside those of the given crosswalk.

    The shares are written as the table ``state_crosswalk`` of ``out_dir``
    (default: a new folder), in the form in which the state conversion reads it.
    """
    t, path = _t(spark, folder), table_path(out_dir or new_work_path(spark, "measured-crosswalk"), "state_crosswalk")
    shapes.state_crosswalk(t.watershed_shapes, t.state_shapes).write.parquet(path)
    return shapes.compare_crosswalks(spark.read.parquet(path), t.state_crosswalk, t.watershed_shapes)


def water_use_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly withdrawal and consumption in cells of 10 km."""
    units = basin_water_budget(spark, folder).where("level = 12").withColumnRenamed("basin", "huc12")
    return shapes.water_use_grid(units, _t(spark, folder).watershed_shapes)
