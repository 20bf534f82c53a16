-- Irrigation withdrawal and consumption per county and year 2000-2020 with year-varying shares, unpadded ids and the twelve-times-first-month divisor.
WITH cells AS (
    SELECT dataset, source_row, year, month, replace(huc12, '"', '') AS huc12,
           CASE WHEN rate IS NULL OR isnan(rate) OR rate IN (999, 888) THEN NULL ELSE rate END AS rate,
           day(last_day(make_date(year, month, 1))) AS days
    FROM watershed_rates
    WHERE dataset IN ('ir_wd_tot', 'ir_cu') AND year BETWEEN 2000 AND 2020
), lines AS (
    SELECT DISTINCT dataset, source_row, year, month, days FROM cells
), cal AS (
    SELECT dataset, year, sum(days) AS denom, arg_min(days, source_row) AS d1 FROM lines GROUP BY dataset, year
), annual AS (
    SELECT c.dataset, c.huc12, c.year, coalesce(sum(c.rate * c.days), 0) / 12 / any_value(cal.d1) AS a
    FROM cells c JOIN cal ON cal.dataset = c.dataset AND cal.year = c.year
    GROUP BY c.dataset, c.huc12, c.year
), xw AS (
    SELECT replace(x.huc12, '"', '') AS huc12, x.county_geoid, x.county_name, x.year, CASE WHEN x.frac IN (999, 888) THEN 0.0 ELSE x.frac END AS w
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
