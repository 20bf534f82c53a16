-- Annual volume and volume / 12 / first line's days per unit (ids unquoted, unpadded).
WITH cells AS (
    SELECT dataset, source_row, year, month, replace(huc12, '"', '') AS huc12, CASE WHEN rate IS NULL OR isnan(rate) OR rate IN (999, 888) THEN NULL ELSE rate END AS rate, day(last_day(make_date(year, month, 1))) AS days
    FROM watershed_rates
), cal AS (
    SELECT dataset, year, count(*) AS n_lines, count(DISTINCT month) AS n_months, sum(days) AS denom,
           arg_min(month, source_row) AS first_month, arg_min(days, source_row) AS first_days
    FROM (SELECT dataset, source_row, min(year) AS year, min(month) AS month, min(days) AS days FROM cells GROUP BY dataset, source_row)
    GROUP BY dataset, year
)
SELECT c.dataset, c.huc12, c.year, coalesce(sum(c.rate * c.days), 0.0) AS volume,
       coalesce(sum(c.rate * c.days), 0.0) / 12 / any_value(cal.first_days) AS annual_rate
FROM cells c JOIN cal ON cal.dataset = c.dataset AND cal.year = c.year
GROUP BY c.dataset, c.huc12, c.year
