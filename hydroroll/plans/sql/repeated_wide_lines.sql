-- Months carried on two or more lines of a series file.
WITH lines AS (SELECT dataset, source_row, min(year) AS year, min(month) AS month FROM watershed_rates GROUP BY ALL),
rep AS (SELECT dataset, year, month, count(*) AS n_lines, list_sort(list(source_row)) AS source_rows
        FROM lines GROUP BY ALL HAVING count(*) >= 2),
u AS (SELECT r.dataset, r.year, r.month, w.huc12, count(*) AS n,
             count(DISTINCT coalesce(CAST(w.rate AS VARCHAR), 'null')) AS d, any_value(r.n_lines) AS n_lines
      FROM watershed_rates w JOIN rep r ON r.dataset = w.dataset AND r.year = w.year AND r.month = w.month GROUP BY ALL)
SELECT rep.dataset, rep.year, rep.month, rep.n_lines, rep.source_rows,
       coalesce((SELECT bool_and(d = 1 AND n = u.n_lines) FROM u WHERE u.dataset = rep.dataset AND u.year = rep.year AND u.month = rep.month), true) AS identical
FROM rep
