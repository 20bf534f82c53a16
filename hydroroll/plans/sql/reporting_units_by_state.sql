-- Per series, year and state: crosswalk units with a positive share and a valid cell.
WITH cells AS (
    SELECT dataset, source_row, year, month, lpad(trim(replace(huc12, '"', '')), CAST(greatest(length(trim(replace(huc12, '"', ''))), 12) AS INTEGER), '0') AS huc12, CASE WHEN rate IS NULL OR isnan(rate) OR rate IN (999, 888) THEN NULL ELSE rate END AS rate, day(last_day(make_date(year, month, 1))) AS days
    FROM watershed_rates
),
periods AS (SELECT DISTINCT dataset, year FROM cells),
states AS (SELECT DISTINCT stusps FROM state_crosswalk WHERE stusps IS NOT NULL),
n AS (SELECT c.dataset, c.year, x.stusps, count(DISTINCT c.huc12) AS n_units
      FROM (SELECT DISTINCT dataset, year, huc12 FROM cells WHERE rate IS NOT NULL) c
      JOIN state_crosswalk x ON x.huc12 = c.huc12 AND x.frac2 > 0 GROUP BY c.dataset, c.year, x.stusps)
SELECT p.dataset, p.year, s.stusps, coalesce(n.n_units, 0) AS n_units
FROM periods p CROSS JOIN states s LEFT JOIN n ON n.dataset = p.dataset AND n.year = p.year AND n.stusps = s.stusps
