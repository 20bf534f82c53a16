-- Per county id and year: thermoelectric, supply and irrigation consumptive use (corrected results) and their total.
WITH te AS (
WITH p AS (
    SELECT year, county, state,
           CASE WHEN cu_mgd IS NULL OR isnan(cu_mgd) OR cu_mgd IN (999, 888) THEN NULL ELSE cu_mgd END AS cu,
           CASE WHEN wd_mgd IS NULL OR isnan(wd_mgd) OR wd_mgd IN (999, 888) THEN NULL ELSE wd_mgd END AS wd
    FROM plant_years
)
SELECT l.county_geoid, l.name AS county, l.stusps AS state, p.year,
       coalesce(sum(p.cu), 0.0) AS cumgd, coalesce(sum(p.wd), 0.0) AS wdmgd
FROM p JOIN county_layer l ON l.name = p.county AND l.stusps = p.state
GROUP BY l.county_geoid, l.name, l.stusps, p.year
), ps AS (
WITH v AS (
    SELECT wsa_agidf, year, month, day(last_day(make_date(year, month, 1))) AS days,
           CASE WHEN ps_cu_m3_mtot IS NULL OR isnan(ps_cu_m3_mtot) OR ps_cu_m3_mtot IN (999, 888) THEN NULL
                ELSE ps_cu_m3_mtot / 3785.41178 / day(last_day(make_date(year, month, 1))) END AS r
    FROM supply_volumes
), cal AS (
    SELECT year, sum(day(last_day(make_date(year, month, 1)))) AS denom
    FROM (SELECT DISTINCT year, month FROM supply_volumes) GROUP BY year
), monthly AS (
    SELECT wsa_agidf, year, month, any_value(days) AS days, sum(r) AS r
    FROM v WHERE wsa_agidf IS NOT NULL GROUP BY wsa_agidf, year, month
), annual AS (
    SELECT m.wsa_agidf, m.year, coalesce(sum(m.r * m.days), 0.0) / any_value(cal.denom) AS a
    FROM monthly m JOIN cal ON cal.year = m.year GROUP BY m.wsa_agidf, m.year
)
SELECT x.state_name AS state, x.name AS county, a.year, coalesce(sum(x.fraction * a.a), 0.0) AS cumgd
FROM annual a JOIN wsa_county_crosswalk x ON x.wsa_agidf = a.wsa_agidf
GROUP BY x.state_name, x.name, a.year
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
), ids AS (
    SELECT c.county_geoid, c.name, s.state_name FROM county_layer c JOIN state_layer s ON s.stusps = c.stusps
), parts AS (
    SELECT county_geoid, year, cumgd AS te, NULL::DOUBLE AS ps, NULL::DOUBLE AS ir FROM te
    UNION ALL SELECT ids.county_geoid, ps.year, NULL, ps.cumgd, NULL FROM ps JOIN ids ON ids.name = ps.county AND ids.state_name = ps.state
    UNION ALL SELECT county_geoid, year, NULL, NULL, wdmgd FROM ir WHERE dataset = 'ir_cu'
), g AS (SELECT county_geoid, year, sum(te) AS te, sum(ps) AS ps, sum(ir) AS ir FROM parts GROUP BY ALL)
SELECT *, coalesce(te, 0) + coalesce(ps, 0) + coalesce(ir, 0) AS total FROM g
