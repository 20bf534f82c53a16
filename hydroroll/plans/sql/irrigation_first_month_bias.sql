-- Gap between the first-month divisor and the day-weighted mean for irrigation units.
WITH cells AS (
    SELECT dataset, source_row, year, month, lpad(trim(replace(huc12, '"', '')), CAST(greatest(length(trim(replace(huc12, '"', ''))), 12) AS INTEGER), '0') AS huc12, CASE WHEN rate IS NULL OR isnan(rate) OR rate IN (999, 888) THEN NULL ELSE rate END AS rate, day(last_day(make_date(year, month, 1))) AS days
    FROM watershed_rates WHERE dataset IN ('ir_wd_tot', 'ir_cu')
), cal AS (
    SELECT dataset, year, count(*) AS n_lines, count(DISTINCT month) AS n_months, sum(days) AS denom,
           arg_min(month, source_row) AS first_month, arg_min(days, source_row) AS first_days
    FROM (SELECT dataset, source_row, min(year) AS year, min(month) AS month, min(days) AS days FROM cells GROUP BY dataset, source_row)
    GROUP BY dataset, year
), v AS (
    SELECT c.dataset, c.huc12, c.year, coalesce(sum(c.rate * c.days), 0.0) AS volume,
           any_value(cal.first_days) AS fd, any_value(cal.denom) AS denom
    FROM cells c JOIN cal ON cal.dataset = c.dataset AND cal.year = c.year
    GROUP BY c.dataset, c.huc12, c.year
)
SELECT dataset, huc12, year, volume / 12 / fd AS reference, volume / denom AS weighted,
       CASE WHEN volume / denom <> 0 THEN (volume / 12 / fd) / (volume / denom) - 1 END AS bias
FROM v
