-- Months inside a series' span that no line holds.
WITH present AS (SELECT DISTINCT dataset, year * 12 + month - 1 AS m FROM watershed_rates),
spans AS (SELECT dataset, min(m) AS lo, max(m) AS hi FROM present GROUP BY dataset),
every AS (SELECT dataset, unnest(range(lo, hi + 1)) AS m FROM spans)
SELECT dataset, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month
FROM every WHERE (dataset, m) NOT IN (SELECT (dataset, m) FROM present)
