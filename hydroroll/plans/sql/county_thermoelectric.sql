-- Plant consumption and withdrawal per county name and year, each plant row counted once per same-named layer county.
WITH p AS (
    SELECT year, county, state,
           CASE WHEN cu_mgd IS NULL OR isnan(cu_mgd) OR cu_mgd IN (999, 888) THEN NULL ELSE cu_mgd END AS cu,
           CASE WHEN wd_mgd IS NULL OR isnan(wd_mgd) OR wd_mgd IN (999, 888) THEN NULL ELSE wd_mgd END AS wd
    FROM plant_years
)
SELECT p.county, p.year, min(p.state) AS state, coalesce(sum(p.cu), 0.0) AS cumgd, coalesce(sum(p.wd), 0.0) AS wdmgd
FROM p JOIN county_layer l ON l.name = p.county
GROUP BY p.county, p.year
