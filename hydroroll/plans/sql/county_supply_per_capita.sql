-- People served and daily withdrawal per person, per county and year.
WITH latest AS (
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY sys_id, year ORDER BY loaded_at DESC,
               CASE WHEN pop IS NULL OR isnan(pop) THEN 0 ELSE 1 END DESC, CASE WHEN isnan(pop) THEN NULL ELSE pop END DESC NULLS LAST,
               CASE WHEN est_per_capita IS NULL OR isnan(est_per_capita) THEN 0 ELSE 1 END DESC,
               CASE WHEN isnan(est_per_capita) THEN NULL ELSE est_per_capita END DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY sys_id, year) AS n_versions
    FROM system_years
)
SELECT sys_id, year, pop, est_per_capita, loaded_at, n_versions FROM r WHERE rn = 1
), valid AS (
    SELECT sys_id, year, pop, est_per_capita FROM latest
    WHERE NOT isnan(pop) AND pop NOT IN (999, 888) AND NOT isnan(est_per_capita) AND est_per_capita NOT IN (999, 888)
), sums AS (
    SELECT x.state_name AS state, x.name AS county, v.year,
           sum(v.pop * x.fraction) AS pop_served, sum(v.pop * v.est_per_capita * x.fraction) / 1e6 AS wd_mgd
    FROM valid v JOIN wsa_county_crosswalk x ON x.wsa_agidf = v.sys_id
    WHERE x.fraction IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN pop_served <> 0 THEN wd_mgd * 1e6 / pop_served END AS gallons_per_person FROM sums
