-- Per month: raw no-data volumes kept by a convert-then-mask pass.
SELECT year, month, count(*) FILTER (WHERE ps_cu_m3_mtot = 999) AS n_999, count(*) FILTER (WHERE ps_cu_m3_mtot = 888) AS n_888,
       count(DISTINCT lpad(CAST(CAST(floor(TRY_CAST(trim(huc12) AS DOUBLE)) AS BIGINT) AS VARCHAR), CAST(greatest(length(CAST(CAST(floor(TRY_CAST(trim(huc12) AS DOUBLE)) AS BIGINT) AS VARCHAR)), 12) AS INTEGER), '0')) AS n_units, sum(ps_cu_m3_mtot / 3785.41178 / day(last_day(make_date(year, month, 1)))) AS escaped_mgd
FROM supply_volumes WHERE ps_cu_m3_mtot IN (999, 888) GROUP BY year, month
