-- Daily demand of each supply-system record.
SELECT sys_id, year, loaded_at, CASE WHEN pop IS NULL OR isnan(pop) OR pop IN (999, 888) THEN NULL ELSE pop END * CASE WHEN est_per_capita IS NULL OR isnan(est_per_capita) OR est_per_capita IN (999, 888) THEN NULL ELSE est_per_capita END AS demand_gpd,
       CASE WHEN pop IS NULL OR isnan(pop) OR pop IN (999, 888) THEN NULL ELSE pop END * CASE WHEN est_per_capita IS NULL OR isnan(est_per_capita) OR est_per_capita IN (999, 888) THEN NULL ELSE est_per_capita END / 1000000 AS demand_mgd
FROM system_years
