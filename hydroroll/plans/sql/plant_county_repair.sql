-- The county that most records of a plant name, and the records that only this recovers.
WITH p AS (
    SELECT row_number() OVER () AS id, *, lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS s, lower(regexp_replace(county, '^\s+|\s+$', '', 'g')) AS c
    FROM plant_years
), votes AS (
    SELECT p.plant_id, l.county_geoid, count(*) AS votes
    FROM p JOIN county_layer l ON lower(trim(l.stusps)) = p.s AND lower(trim(l.name)) = p.c
    GROUP BY ALL
), won AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY votes DESC, county_geoid) AS place FROM votes
), lost AS (
    SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM county_layer l WHERE l.stusps = p.state AND l.name = p.county)
), recovered AS (
    SELECT plant_id, count(*) AS n, sum(wd_mgd) FILTER (NOT isnan(wd_mgd) AND wd_mgd NOT IN (999, 888)) AS wd FROM lost GROUP BY plant_id
)
SELECT a.plant_id, w.county_geoid, coalesce(w.votes, 0) AS votes, a.n_rows,
       CASE WHEN w.plant_id IS NULL THEN 0 ELSE coalesce(r.n, 0) END AS n_recovered,
       CASE WHEN w.plant_id IS NULL THEN 0.0 ELSE coalesce(r.wd, 0.0) END AS wd_recovered
FROM (SELECT plant_id, count(*) AS n_rows FROM p GROUP BY plant_id) a
LEFT JOIN won w ON w.plant_id = a.plant_id AND w.place = 1
LEFT JOIN recovered r ON r.plant_id = a.plant_id
