-- Irrigation fact and crosswalk ids differing only by a leading zero.
WITH f AS (SELECT DISTINCT dataset, replace(huc12, '"', '') AS fact_id FROM watershed_rates WHERE dataset IN ('ir_wd_tot', 'ir_cu')),
x AS (SELECT huc12 AS crosswalk_id, count(*) AS n_crosswalk_rows FROM irrigation_crosswalk GROUP BY huc12)
SELECT f.dataset, f.fact_id, x.crosswalk_id, x.n_crosswalk_rows
FROM f JOIN x ON lpad(f.fact_id, CAST(greatest(length(f.fact_id), 12) AS INTEGER), '0') = lpad(x.crosswalk_id, CAST(greatest(length(x.crosswalk_id), 12) AS INTEGER), '0')
WHERE f.fact_id <> x.crosswalk_id
