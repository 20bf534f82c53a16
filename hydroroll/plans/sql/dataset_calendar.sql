-- Per series and year: lines, months, day denominator and first line's month.
WITH cells AS (
    SELECT dataset, source_row, year, month, lpad(trim(replace(huc12, '"', '')), CAST(greatest(length(trim(replace(huc12, '"', ''))), 12) AS INTEGER), '0') AS huc12, CASE WHEN rate IS NULL OR isnan(rate) OR rate IN (999, 888) THEN NULL ELSE rate END AS rate, day(last_day(make_date(year, month, 1))) AS days
    FROM watershed_rates
), cal AS (
    SELECT dataset, year, count(*) AS n_lines, count(DISTINCT month) AS n_months, sum(days) AS denom,
           arg_min(month, source_row) AS first_month, arg_min(days, source_row) AS first_days
    FROM (SELECT dataset, source_row, min(year) AS year, min(month) AS month, min(days) AS days FROM cells GROUP BY dataset, source_row)
    GROUP BY dataset, year
)
SELECT dataset, year, n_lines, n_months, CAST(denom AS BIGINT) AS denom_days, first_month, first_days,
       12 - n_months AS missing_months
FROM cal
