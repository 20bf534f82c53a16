-- Per watershed: rows, states, share sum and NULL shares of the state crosswalk.
SELECT huc12, count(*) AS n_rows, count(DISTINCT stusps) AS n_states, coalesce(sum(frac2), 0.0) AS share_sum,
       count(*) FILTER (WHERE frac2 IS NULL) AS n_null,
       count(*) FILTER (WHERE frac2 IS NULL) > 0 OR abs(coalesce(sum(frac2), 0.0) - 1) > 1e-6 AS off
FROM state_crosswalk GROUP BY huc12
