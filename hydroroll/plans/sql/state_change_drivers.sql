-- The ten watersheds with the largest part in each state's change since the year before.
WITH annual AS (
WITH cells AS (
    SELECT dataset, source_row, year, month,
           lpad(trim(replace(huc12, '"', '')), CAST(greatest(length(trim(replace(huc12, '"', ''))), 12) AS INTEGER), '0') AS huc12,
           CASE WHEN rate IS NULL OR isnan(rate) OR rate IN (999, 888) THEN NULL ELSE rate END AS rate,
           day(last_day(make_date(year, month, 1))) AS days
    FROM watershed_rates
), cal AS (
    SELECT dataset, year, sum(days) AS denom
    FROM (SELECT DISTINCT dataset, source_row, year, month, days FROM cells)
    GROUP BY dataset, year
)
SELECT c.dataset, c.huc12, c.year,
       round_even(coalesce(sum(c.rate * c.days), 0) / any_value(cal.denom) * 10000, 0) / 10000 AS annual_rate
FROM cells c JOIN cal ON c.dataset = cal.dataset AND c.year = cal.year
GROUP BY c.dataset, c.huc12, c.year
), lines AS (
    SELECT DISTINCT dataset, year FROM watershed_rates
), shares AS (
    SELECT huc12, stusps, coalesce(sum(frac2), 0) AS share FROM state_crosswalk GROUP BY ALL
), units AS (
    SELECT DISTINCT dataset, huc12 FROM annual
), changes AS (
    SELECT l.dataset, s.stusps, l.year, u.huc12,
           round_even((coalesce(a.annual_rate, 0) - coalesce(b.annual_rate, 0)) * s.share * 1e8, 0) / 1e8 AS change
    FROM lines l JOIN lines before ON before.dataset = l.dataset AND before.year = l.year - 1
    JOIN units u ON u.dataset = l.dataset JOIN shares s ON s.huc12 = u.huc12
    LEFT JOIN annual a ON a.dataset = l.dataset AND a.huc12 = u.huc12 AND a.year = l.year
    LEFT JOIN annual b ON b.dataset = l.dataset AND b.huc12 = u.huc12 AND b.year = l.year - 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, stusps, year ORDER BY abs(change) DESC, huc12) AS rank,
           sum(change) OVER (PARTITION BY dataset, stusps, year) AS state_change
    FROM changes WHERE change <> 0
)
SELECT dataset, stusps, year, CAST(rank AS INTEGER) AS rank, huc12, change, round_even(state_change * 1e8, 0) / 1e8 AS state_change
FROM ranked WHERE rank <= 10
