-- Per service area and month: summed facility daily rates.
WITH v AS (
    SELECT wsa_agidf, facility_id, year, month, CASE WHEN ps_cu_m3_mtot IS NULL OR isnan(ps_cu_m3_mtot) OR ps_cu_m3_mtot IN (999, 888) THEN NULL ELSE ps_cu_m3_mtot END / 3785.41178 / day(last_day(make_date(year, month, 1))) AS r
    FROM supply_volumes WHERE wsa_agidf IS NOT NULL
)
SELECT wsa_agidf, year, month, coalesce(sum(r), 0.0) AS mgd,
       count(DISTINCT facility_id) FILTER (WHERE r IS NOT NULL) AS n_facilities,
       count(*) FILTER (WHERE r IS NULL) AS n_missing
FROM v GROUP BY wsa_agidf, year, month
