-- People by the watershed that supplies them, and those whom no other one supplies.
WITH latest AS (
    SELECT sys_id, year, pop, row_number() OVER (PARTITION BY sys_id, year ORDER BY loaded_at DESC,
               CASE WHEN isnan(pop) THEN NULL ELSE pop END DESC NULLS LAST) AS rn
    FROM system_years
), drawn AS (
    SELECT lpad(CAST(CAST(floor(TRY_CAST(trim(huc12) AS DOUBLE)) AS BIGINT) AS VARCHAR),
                CAST(greatest(length(CAST(CAST(floor(TRY_CAST(trim(huc12) AS DOUBLE)) AS BIGINT) AS VARCHAR)), 12) AS INTEGER), '0') AS unit,
           wsa_agidf, year, sum(ps_cu_m3_mtot) AS volume
    FROM supply_volumes
    WHERE ps_cu_m3_mtot > 0 AND NOT isnan(ps_cu_m3_mtot) AND ps_cu_m3_mtot NOT IN (999, 888)
      AND wsa_agidf IS NOT NULL AND TRY_CAST(trim(huc12) AS DOUBLE) IS NOT NULL
    GROUP BY ALL
), area AS (
    SELECT wsa_agidf, year, sum(volume) AS total, count(*) AS n_sources FROM drawn GROUP BY ALL
)
SELECT d.unit AS huc12, d.year, count(*) AS n_areas, sum(l.pop * d.volume / a.total) AS people,
       coalesce(sum(l.pop) FILTER (a.n_sources = 1), 0.0) AS people_sole
FROM drawn d JOIN area a ON a.wsa_agidf = d.wsa_agidf AND a.year = d.year
JOIN latest l ON l.sys_id = d.wsa_agidf AND l.year = d.year AND l.rn = 1
WHERE l.pop IS NOT NULL AND NOT isnan(l.pop) AND l.pop NOT IN (999, 888)
GROUP BY d.unit, d.year
