-- Consumed share of withdrawals per state and year.
WITH sr AS (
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
), annual AS (
    SELECT c.dataset, c.huc12, c.year,
           round_even(coalesce(sum(c.rate * c.days), 0) / any_value(cal.denom) * 10000, 0) / 10000 AS a
    FROM cells c JOIN cal ON c.dataset = cal.dataset AND c.year = cal.year
    GROUP BY c.dataset, c.huc12, c.year
), states AS (
    SELECT DISTINCT stusps FROM state_crosswalk WHERE stusps IS NOT NULL
), sums AS (
    SELECT a.dataset, x.stusps, a.year, sum(x.frac2 * a.a) AS v
    FROM annual a JOIN state_crosswalk x ON x.huc12 = a.huc12
    GROUP BY a.dataset, x.stusps, a.year
)
SELECT cal.dataset, s.stusps, cal.year, coalesce(sums.v, 0.0) AS value
FROM cal CROSS JOIN states s
LEFT JOIN sums ON sums.dataset = cal.dataset AND sums.year = cal.year AND sums.stusps = s.stusps
), g AS (
    SELECT stusps, year,
           sum(value) FILTER (WHERE dataset = 'ir_cu') AS ir_cu, sum(value) FILTER (WHERE dataset = 'ir_wd_tot') AS ir_wd,
           sum(value) FILTER (WHERE dataset = 'te_cu_gw') AS cg, sum(value) FILTER (WHERE dataset = 'te_cu_sw') AS cs,
           sum(value) FILTER (WHERE dataset = 'te_wd_gw') AS wg, sum(value) FILTER (WHERE dataset = 'te_wd_sw') AS ws
    FROM sr GROUP BY stusps, year
)
SELECT stusps, year, CASE WHEN ir_wd <> 0 THEN ir_cu / ir_wd END AS ir_ratio,
       CASE WHEN wg + ws <> 0 THEN (cg + cs) / (wg + ws) END AS te_ratio
FROM g WHERE ir_wd IS NOT NULL OR wg IS NOT NULL
