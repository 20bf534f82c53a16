-- Public-supply consumption per state and year from facility volumes; codes masked after conversion.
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
