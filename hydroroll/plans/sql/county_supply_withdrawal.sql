-- Public-supply withdrawals (population x per-capita x share / 1e6) per county name and year.
WITH s AS (
    SELECT sys_id, year,
           CASE WHEN pop IS NULL OR isnan(pop) OR pop IN (999, 888) THEN NULL ELSE pop END AS pop,
           CASE WHEN est_per_capita IS NULL OR isnan(est_per_capita) OR est_per_capita IN (999, 888) THEN NULL ELSE est_per_capita END AS epc
    FROM system_years
)
SELECT x.name AS county, s.year, min(x.state_name) AS state, coalesce(sum(s.pop * s.epc * x.fraction / 1000000), 0.0) AS wdgpd
FROM s JOIN wsa_county_crosswalk x ON x.wsa_agidf = s.sys_id
GROUP BY x.name, s.year
