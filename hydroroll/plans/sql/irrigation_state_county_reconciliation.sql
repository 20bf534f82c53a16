-- State irrigation totals against summed corrected county totals.
WITH sr AS (
WITH cells AS (
    SELECT dataset, source_row, year, month,
           lpad(trim(replace(huc12, '"', '')), CAST(greatest(length(trim(replace(huc12, '"', ''))), 12) AS INTEGER), '0') AS huc12,
           CASE WHEN rate IS NULL OR isnan(rate) OR rate IN (999, 888) THEN NULL ELSE rate END AS rate,
           day(last_day(make_date(year, month, 1))) AS days
    FROM watershed_rates
), cal AS (
    SELECT dataset, year, sum(days) AS denom
    FROM (SELECT DISTINCT dataset, source_row, year, month, days FROM cells)
    GROUP BY dataset, year
), annual AS (
    SELECT c.dataset, c.huc12, c.year,
           round_even(coalesce(sum(c.rate * c.days), 0) / any_value(cal.denom) * 10000, 0) / 10000 AS a
    FROM cells c JOIN cal ON c.dataset = cal.dataset AND c.year = cal.year
    GROUP BY c.dataset, c.huc12, c.year
), states AS (
    SELECT DISTINCT stusps FROM state_crosswalk WHERE stusps IS NOT NULL
), sums AS (
    SELECT a.dataset, x.stusps, a.year, sum(x.frac2 * a.a) AS v
    FROM annual a JOIN state_crosswalk x ON x.huc12 = a.huc12
    GROUP BY a.dataset, x.stusps, a.year
)
SELECT cal.dataset, s.stusps, cal.year, coalesce(sums.v, 0.0) AS value
FROM cal CROSS JOIN states s
LEFT JOIN sums ON sums.dataset = cal.dataset AND sums.year = cal.year AND sums.stusps = s.stusps
), ir AS (
WITH cells AS (
    SELECT dataset, source_row, year, month, lpad(trim(replace(huc12, '"', '')), CAST(greatest(length(trim(replace(huc12, '"', ''))), 12) AS INTEGER), '0') AS huc12,
           CASE WHEN rate IS NULL OR isnan(rate) OR rate IN (999, 888) THEN NULL ELSE rate END AS rate,
           day(last_day(make_date(year, month, 1))) AS days
    FROM watershed_rates
    WHERE dataset IN ('ir_wd_tot', 'ir_cu') AND year BETWEEN 2000 AND 2020
), lines AS (
    SELECT DISTINCT dataset, source_row, year, month, days FROM cells
), cal AS (
    SELECT dataset, year, sum(days) AS denom, arg_min(days, source_row) AS d1 FROM lines GROUP BY dataset, year
), annual AS (
    SELECT c.dataset, c.huc12, c.year, coalesce(sum(c.rate * c.days), 0) / any_value(cal.denom) AS a
    FROM cells c JOIN cal ON cal.dataset = c.dataset AND cal.year = c.year
    GROUP BY c.dataset, c.huc12, c.year
), xw AS (
    SELECT lpad(trim(replace(x.huc12, '"', '')), CAST(greatest(length(trim(replace(x.huc12, '"', ''))), 12) AS INTEGER), '0') AS huc12, x.county_geoid, x.county_name, x.year, CASE WHEN x.frac IN (999, 888) THEN 0.0 ELSE x.frac END AS w
    FROM (SELECT huc12, county_geoid, county_name, CAST(unnest(range(2000, 2021)) AS INTEGER) AS year,
                 unnest([frac_area_2000, frac_area_2001, frac_area_2002, frac_area_2003, frac_area_2004, frac_area_2005, frac_area_2006, frac_area_2007, frac_area_2008, frac_area_2009, frac_area_2010, frac_area_2011, frac_area_2012, frac_area_2013, frac_area_2014, frac_area_2015, frac_area_2016, frac_area_2017, frac_area_2018, frac_area_2019, frac_area_2020]) AS frac
          FROM irrigation_crosswalk) x
), units AS (
    SELECT DISTINCT dataset, huc12 FROM cells
)
SELECT u.dataset, xw.county_geoid, xw.county_name AS county, xw.year, coalesce(sum(xw.w * a.a), 0.0) AS wdmgd
FROM xw JOIN units u ON u.huc12 = xw.huc12
LEFT JOIN annual a ON a.dataset = u.dataset AND a.huc12 = xw.huc12 AND a.year = xw.year
GROUP BY u.dataset, xw.county_geoid, xw.county_name, xw.year
),
parts AS (
    SELECT stusps, year, value AS s, NULL::DOUBLE AS c FROM sr WHERE dataset = 'ir_wd_tot'
    UNION ALL SELECT l.stusps, ir.year, NULL, ir.wdmgd FROM ir JOIN county_layer l ON l.county_geoid = ir.county_geoid WHERE ir.dataset = 'ir_wd_tot'
), g AS (SELECT stusps, year, sum(s) AS state_value, sum(c) AS county_value FROM parts GROUP BY ALL)
SELECT *, state_value - county_value AS diff FROM g
