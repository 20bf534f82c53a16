-- All five county datasets, one row per result row and measure.
WITH te AS (
WITH p AS (
    SELECT year, county, state,
           CASE WHEN cu_mgd IS NULL OR isnan(cu_mgd) OR cu_mgd IN (999, 888) THEN NULL ELSE cu_mgd END AS cu,
           CASE WHEN wd_mgd IS NULL OR isnan(wd_mgd) OR wd_mgd IN (999, 888) THEN NULL ELSE wd_mgd END AS wd
    FROM plant_years
)
SELECT p.county, p.year, min(p.state) AS state, coalesce(sum(p.cu), 0.0) AS cumgd, coalesce(sum(p.wd), 0.0) AS wdmgd
FROM p JOIN county_layer l ON l.name = p.county
GROUP BY p.county, p.year
), wd AS (
WITH s AS (
    SELECT sys_id, year,
           CASE WHEN pop IS NULL OR isnan(pop) OR pop IN (999, 888) THEN NULL ELSE pop END AS pop,
           CASE WHEN est_per_capita IS NULL OR isnan(est_per_capita) OR est_per_capita IN (999, 888) THEN NULL ELSE est_per_capita END AS epc
    FROM system_years
)
SELECT x.name AS county, s.year, min(x.state_name) AS state, coalesce(sum(s.pop * s.epc * x.fraction / 1000000), 0.0) AS wdgpd
FROM s JOIN wsa_county_crosswalk x ON x.wsa_agidf = s.sys_id
GROUP BY x.name, s.year
), cu AS (
WITH v AS (
    SELECT wsa_agidf, year,
           CASE WHEN ps_cu_m3_mtot IS NULL OR isnan(ps_cu_m3_mtot) OR ps_cu_m3_mtot IN (999, 888) THEN NULL
                ELSE ps_cu_m3_mtot / 3785.41178 / day(last_day(make_date(year, month, 1))) END AS r
    FROM supply_volumes WHERE wsa_agidf IS NOT NULL
)
SELECT x.name AS county, v.year, min(x.state_name) AS state, coalesce(sum(v.r), 0.0) / 1000000 AS cumgd
FROM v JOIN wsa_county_crosswalk x ON x.wsa_agidf = v.wsa_agidf
GROUP BY x.name, v.year
), ir AS (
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
), res AS (
    SELECT 'te' AS dataset, county, NULL::VARCHAR AS county_geoid, state, year, 'cumgd' AS measure, cumgd AS value FROM te
    UNION ALL SELECT 'te', county, NULL, state, year, 'wdmgd', wdmgd FROM te
    UNION ALL SELECT 'ps_wd', county, NULL, state, year, 'wdgpd', wdgpd FROM wd
    UNION ALL SELECT 'ps_cu', county, NULL, state, year, 'cumgd', cumgd FROM cu
    UNION ALL SELECT dataset, county, county_geoid, NULL, year, 'wdmgd', wdmgd FROM ir
)
SELECT * FROM res
