-- Every unit's rate in every month of its series; a missing one is the mean of the same month in the nearest years that have it.
WITH cells AS (
    SELECT dataset, year * 12 + month - 1 AS t,
           lpad(trim(replace(huc12, '"', '')), CAST(greatest(length(trim(replace(huc12, '"', ''))), 12) AS INTEGER), '0') AS huc12,
           CASE WHEN rate IS NULL OR isnan(rate) OR rate IN (999, 888) THEN NULL ELSE rate END AS rate
    FROM watershed_rates
), months AS (
    SELECT dataset, unnest(range(min(t), max(t) + 1)) AS t FROM cells GROUP BY dataset
), reported AS (
    SELECT dataset, huc12, t, avg(rate) AS r FROM cells GROUP BY dataset, huc12, t
), grid AS (
    SELECT u.dataset, u.huc12, m.t, r.r
    FROM (SELECT DISTINCT dataset, huc12 FROM cells) u
    JOIN months m ON m.dataset = u.dataset
    LEFT JOIN reported r ON r.dataset = u.dataset AND r.huc12 = u.huc12 AND r.t = m.t
), near AS (
    SELECT *,
           (SELECT max_by(e.r, e.t) FROM reported e WHERE e.dataset = g.dataset AND e.huc12 = g.huc12 AND e.r IS NOT NULL AND e.t < g.t AND (g.t - e.t) % 12 = 0) AS earlier,
           (SELECT min_by(l.r, l.t) FROM reported l WHERE l.dataset = g.dataset AND l.huc12 = g.huc12 AND l.r IS NOT NULL AND l.t > g.t AND (l.t - g.t) % 12 = 0) AS later
    FROM grid g
)
SELECT dataset, huc12, CAST(t // 12 AS INTEGER) AS year, CAST(t % 12 + 1 AS INTEGER) AS month,
       coalesce(r, (earlier + later) / 2, earlier, later) AS mgd, r IS NULL AS estimated
FROM near
