-- Day-weighted annual mean rate per series, unit and year, rounded half-even to 4 places.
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
