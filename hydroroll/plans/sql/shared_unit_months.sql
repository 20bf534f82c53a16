-- Unit months reported by two or more facility rows.
WITH rows AS (
    SELECT lpad(CAST(CAST(floor(TRY_CAST(trim(huc12) AS DOUBLE)) AS BIGINT) AS VARCHAR), CAST(greatest(length(CAST(CAST(floor(TRY_CAST(trim(huc12) AS DOUBLE)) AS BIGINT) AS VARCHAR)), 12) AS INTEGER), '0') AS huc12, facility_id, year, month,
           (CASE WHEN isnan(ps_cu_m3_mtot) THEN NULL ELSE ps_cu_m3_mtot END) / 3785.41178 / day(last_day(make_date(year, month, 1))) AS rate
    FROM supply_volumes
)
SELECT huc12, year, month, count(*) AS n_rows, count(DISTINCT facility_id) AS n_facilities,
       avg(rate) AS mean_mgd, sum(rate) AS sum_mgd
FROM rows WHERE huc12 IS NOT NULL AND rate IS NOT NULL GROUP BY huc12, year, month HAVING count(*) >= 2
