-- Latest version of each system-year.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY sys_id, year ORDER BY loaded_at DESC,
               CASE WHEN pop IS NULL OR isnan(pop) THEN 0 ELSE 1 END DESC, CASE WHEN isnan(pop) THEN NULL ELSE pop END DESC NULLS LAST,
               CASE WHEN est_per_capita IS NULL OR isnan(est_per_capita) THEN 0 ELSE 1 END DESC,
               CASE WHEN isnan(est_per_capita) THEN NULL ELSE est_per_capita END DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY sys_id, year) AS n_versions
    FROM system_years
)
SELECT sys_id, year, pop, est_per_capita, loaded_at, n_versions FROM r WHERE rn = 1
