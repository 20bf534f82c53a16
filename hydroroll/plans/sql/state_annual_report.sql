-- State results of all twelve datasets, one column per year.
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
), sv AS (
WITH rows AS (
    SELECT lpad(CAST(CAST(floor(TRY_CAST(trim(huc12) AS DOUBLE)) AS BIGINT) AS VARCHAR),
                CAST(greatest(length(CAST(CAST(floor(TRY_CAST(trim(huc12) AS DOUBLE)) AS BIGINT) AS VARCHAR)), 12) AS INTEGER), '0') AS huc12,
           year, month, day(last_day(make_date(year, month, 1))) AS days,
           (CASE WHEN isnan(ps_cu_m3_mtot) THEN NULL ELSE ps_cu_m3_mtot END) / 3785.41178 / day(last_day(make_date(year, month, 1))) AS rate
    FROM supply_volumes
), monthly AS (
    SELECT huc12, year, month, any_value(days) AS days, avg(rate) AS m
    FROM rows WHERE huc12 IS NOT NULL AND rate IS NOT NULL
    GROUP BY huc12, year, month
), cal AS (
    SELECT year, sum(days) AS denom FROM (SELECT DISTINCT year, month, days FROM monthly) GROUP BY year
), annual AS (
    SELECT m.huc12, m.year,
           round_even(coalesce(sum((CASE WHEN m IN (999, 888) THEN NULL ELSE m END) * m.days), 0) / any_value(cal.denom) * 10000, 0) / 10000 AS a
    FROM monthly m JOIN cal ON cal.year = m.year
    GROUP BY m.huc12, m.year
), states AS (
    SELECT DISTINCT stusps FROM state_crosswalk WHERE stusps IS NOT NULL
), sums AS (
    SELECT x.stusps, a.year, sum(x.frac2 * a.a) AS v
    FROM annual a JOIN state_crosswalk x ON x.huc12 = a.huc12
    GROUP BY x.stusps, a.year
)
SELECT 'ps_cu' AS dataset, s.stusps, cal.year, coalesce(sums.v, 0.0) AS value
FROM cal CROSS JOIN states s
LEFT JOIN sums ON sums.year = cal.year AND sums.stusps = s.stusps
), res AS (SELECT * FROM sr UNION ALL SELECT * FROM sv)
SELECT dataset, stusps, max(value) FILTER (WHERE year = 2000) AS year2000, max(value) FILTER (WHERE year = 2001) AS year2001, max(value) FILTER (WHERE year = 2002) AS year2002, max(value) FILTER (WHERE year = 2003) AS year2003, max(value) FILTER (WHERE year = 2004) AS year2004, max(value) FILTER (WHERE year = 2005) AS year2005, max(value) FILTER (WHERE year = 2006) AS year2006, max(value) FILTER (WHERE year = 2007) AS year2007, max(value) FILTER (WHERE year = 2008) AS year2008, max(value) FILTER (WHERE year = 2009) AS year2009, max(value) FILTER (WHERE year = 2010) AS year2010, max(value) FILTER (WHERE year = 2011) AS year2011, max(value) FILTER (WHERE year = 2012) AS year2012, max(value) FILTER (WHERE year = 2013) AS year2013, max(value) FILTER (WHERE year = 2014) AS year2014, max(value) FILTER (WHERE year = 2015) AS year2015, max(value) FILTER (WHERE year = 2016) AS year2016, max(value) FILTER (WHERE year = 2017) AS year2017, max(value) FILTER (WHERE year = 2018) AS year2018, max(value) FILTER (WHERE year = 2019) AS year2019, max(value) FILTER (WHERE year = 2020) AS year2020 FROM res GROUP BY dataset, stusps
