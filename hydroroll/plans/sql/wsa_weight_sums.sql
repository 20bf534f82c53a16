-- Per service area: rows, counties, share sum and NULL shares of the county crosswalk.
SELECT wsa_agidf, count(*) AS n_rows, count(DISTINCT county_geoid) AS n_counties, coalesce(sum(fraction), 0.0) AS share_sum,
       count(*) FILTER (WHERE fraction IS NULL) AS n_null,
       count(*) FILTER (WHERE fraction IS NULL) > 0 OR abs(coalesce(sum(fraction), 0.0) - 1) > 1e-6 AS off
FROM wsa_county_crosswalk GROUP BY wsa_agidf
