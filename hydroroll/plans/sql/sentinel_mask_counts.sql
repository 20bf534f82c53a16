-- Rate cells per series and year by kind.
SELECT dataset, year, count(*) AS n_cells,
       count(*) FILTER (WHERE rate IS NOT NULL AND NOT isnan(rate) AND rate NOT IN (999, 888)) AS n_valid,
       count(*) FILTER (WHERE rate IS NULL) AS n_empty, count(*) FILTER (WHERE isnan(rate)) AS n_nan,
       count(*) FILTER (WHERE rate = 999) AS n_999, count(*) FILTER (WHERE rate = 888) AS n_888
FROM watershed_rates GROUP BY dataset, year
