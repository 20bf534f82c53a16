-- System-years reported more than once: first and latest population.
WITH r AS (
    SELECT sys_id, year, pop,
           row_number() OVER (PARTITION BY sys_id, year ORDER BY loaded_at DESC,
               CASE WHEN pop IS NULL OR isnan(pop) THEN 0 ELSE 1 END DESC, CASE WHEN isnan(pop) THEN NULL ELSE pop END DESC NULLS LAST,
               CASE WHEN est_per_capita IS NULL OR isnan(est_per_capita) THEN 0 ELSE 1 END DESC,
               CASE WHEN isnan(est_per_capita) THEN NULL ELSE est_per_capita END DESC NULLS LAST) AS latest_rn,
           row_number() OVER (PARTITION BY sys_id, year ORDER BY loaded_at ASC,
               CASE WHEN pop IS NULL OR isnan(pop) THEN 0 ELSE 1 END ASC, CASE WHEN isnan(pop) THEN NULL ELSE pop END ASC NULLS FIRST,
               CASE WHEN est_per_capita IS NULL OR isnan(est_per_capita) THEN 0 ELSE 1 END ASC,
               CASE WHEN isnan(est_per_capita) THEN NULL ELSE est_per_capita END ASC NULLS FIRST) AS first_rn,
           count(*) OVER (PARTITION BY sys_id, year) AS n_versions
    FROM system_years
), g AS (
    SELECT sys_id, year, any_value(n_versions) AS n_versions,
           max(CASE WHEN pop IS NULL OR isnan(pop) OR pop IN (999, 888) THEN NULL ELSE pop END) FILTER (WHERE first_rn = 1) AS first_pop,
           max(CASE WHEN pop IS NULL OR isnan(pop) OR pop IN (999, 888) THEN NULL ELSE pop END) FILTER (WHERE latest_rn = 1) AS latest_pop
    FROM r GROUP BY sys_id, year
)
SELECT sys_id, year, n_versions, first_pop, latest_pop, latest_pop - first_pop AS pop_change FROM g WHERE n_versions >= 2
