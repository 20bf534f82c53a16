-- Per facility: reporting span, months reported, gaps and missing volumes.
WITH f AS (
    SELECT facility_id, min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi,
           count(DISTINCT year * 12 + month - 1) AS n_months,
           count(*) FILTER (WHERE CASE WHEN ps_cu_m3_mtot IS NULL OR isnan(ps_cu_m3_mtot) OR ps_cu_m3_mtot IN (999, 888) THEN NULL ELSE ps_cu_m3_mtot END IS NULL) AS n_missing
    FROM supply_volumes GROUP BY facility_id
)
SELECT facility_id, CAST(lo // 12 AS INTEGER) AS first_year, CAST(lo % 12 + 1 AS INTEGER) AS first_month,
       CAST(hi // 12 AS INTEGER) AS last_year, CAST(hi % 12 + 1 AS INTEGER) AS last_month,
       n_months, CAST(hi - lo + 1 - n_months AS BIGINT) AS n_gaps, n_missing
FROM f
