-- Public-supply consumption per county name and year: monthly daily rates added, copied whole to each county, / 1e6.
WITH v AS (
    SELECT wsa_agidf, year,
           CASE WHEN ps_cu_m3_mtot IS NULL OR isnan(ps_cu_m3_mtot) OR ps_cu_m3_mtot IN (999, 888) THEN NULL
                ELSE ps_cu_m3_mtot / 3785.41178 / day(last_day(make_date(year, month, 1))) END AS r
    FROM supply_volumes WHERE wsa_agidf IS NOT NULL
)
SELECT x.name AS county, v.year, min(x.state_name) AS state, coalesce(sum(v.r), 0.0) / 1000000 AS cumgd
FROM v JOIN wsa_county_crosswalk x ON x.wsa_agidf = v.wsa_agidf
GROUP BY x.name, v.year
