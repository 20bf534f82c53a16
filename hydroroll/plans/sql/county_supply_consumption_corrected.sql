-- Public-supply consumption per state, county and year as a day-weighted annual rate times the area share.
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
