-- Name-only against state-and-name thermoelectric withdrawals.
WITH d AS (
WITH p AS (
    SELECT year, county, state,
           CASE WHEN cu_mgd IS NULL OR isnan(cu_mgd) OR cu_mgd IN (999, 888) THEN NULL ELSE cu_mgd END AS cu,
           CASE WHEN wd_mgd IS NULL OR isnan(wd_mgd) OR wd_mgd IN (999, 888) THEN NULL ELSE wd_mgd END AS wd
    FROM plant_years
)
SELECT p.county, p.year, min(p.state) AS state, coalesce(sum(p.cu), 0.0) AS cumgd, coalesce(sum(p.wd), 0.0) AS wdmgd
FROM p JOIN county_layer l ON l.name = p.county
GROUP BY p.county, p.year
), c AS (
WITH p AS (
    SELECT year, county, state,
           CASE WHEN cu_mgd IS NULL OR isnan(cu_mgd) OR cu_mgd IN (999, 888) THEN NULL ELSE cu_mgd END AS cu,
           CASE WHEN wd_mgd IS NULL OR isnan(wd_mgd) OR wd_mgd IN (999, 888) THEN NULL ELSE wd_mgd END AS wd
    FROM plant_years
)
SELECT l.county_geoid, l.name AS county, l.stusps AS state, p.year,
       coalesce(sum(p.cu), 0.0) AS cumgd, coalesce(sum(p.wd), 0.0) AS wdmgd
FROM p JOIN county_layer l ON l.name = p.county AND l.stusps = p.state
GROUP BY l.county_geoid, l.name, l.stusps, p.year
),
cc AS (SELECT county, year, sum(wdmgd) AS wd FROM c GROUP BY ALL),
n AS (SELECT name, count(*) AS k FROM county_layer GROUP BY name)
SELECT d.county, d.year, d.wdmgd AS default_wd, coalesce(cc.wd, 0.0) AS corrected_wd, coalesce(n.k, 0) AS n_namesakes,
       CASE WHEN coalesce(cc.wd, 0.0) <> 0 THEN d.wdmgd / cc.wd END AS factor
FROM d LEFT JOIN cc ON cc.county = d.county AND cc.year = d.year LEFT JOIN n ON n.name = d.county
