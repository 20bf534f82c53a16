-- Plant rows whose county name matches no layer name.
WITH u AS (SELECT * FROM plant_years p WHERE p.county IS NULL OR p.county NOT IN (SELECT name FROM county_layer))
SELECT county, state, count(*) AS n_rows, coalesce(sum(CASE WHEN wd_mgd IS NULL OR isnan(wd_mgd) OR wd_mgd IN (999, 888) THEN NULL ELSE wd_mgd END), 0.0) AS wd_mgd_total,
       coalesce(lower(trim(county)) IN (SELECT lower(trim(name)) FROM county_layer), false) AS near_match
FROM u GROUP BY county, state
