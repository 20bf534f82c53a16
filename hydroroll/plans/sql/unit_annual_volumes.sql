-- Annual million gallons and valid cells per unit, series and year.
WITH cells AS (
    SELECT dataset, source_row, year, month, lpad(trim(replace(huc12, '"', '')), CAST(greatest(length(trim(replace(huc12, '"', ''))), 12) AS INTEGER), '0') AS huc12, CASE WHEN rate IS NULL OR isnan(rate) OR rate IN (999, 888) THEN NULL ELSE rate END AS rate, day(last_day(make_date(year, month, 1))) AS days
    FROM watershed_rates
)
SELECT dataset, huc12, year, coalesce(sum(rate * days), 0.0) AS mg, count(rate) AS n_valid
FROM cells GROUP BY dataset, huc12, year
