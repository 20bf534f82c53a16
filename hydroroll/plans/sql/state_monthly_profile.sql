-- Monthly mgd per state and series through the state crosswalk.
WITH cells AS (
    SELECT dataset, source_row, year, month, lpad(trim(replace(huc12, '"', '')), CAST(greatest(length(trim(replace(huc12, '"', ''))), 12) AS INTEGER), '0') AS huc12, CASE WHEN rate IS NULL OR isnan(rate) OR rate IN (999, 888) THEN NULL ELSE rate END AS rate, day(last_day(make_date(year, month, 1))) AS days
    FROM watershed_rates
),
periods AS (SELECT DISTINCT dataset, year, month FROM cells),
states AS (SELECT DISTINCT stusps FROM state_crosswalk WHERE stusps IS NOT NULL),
m AS (SELECT dataset, huc12, year, month, avg(rate) AS m FROM cells WHERE rate IS NOT NULL GROUP BY ALL),
s AS (SELECT m.dataset, x.stusps, m.year, m.month, sum(x.frac2 * m.m) AS v FROM m JOIN state_crosswalk x ON x.huc12 = m.huc12 GROUP BY ALL)
SELECT p.dataset, st.stusps, p.year, p.month, coalesce(s.v, 0.0) AS mgd, coalesce(s.v, 0.0) * day(last_day(make_date(p.year, p.month, 1))) AS mg
FROM periods p CROSS JOIN states st LEFT JOIN s ON s.dataset = p.dataset AND s.stusps = st.stusps AND s.year = p.year AND s.month = p.month
