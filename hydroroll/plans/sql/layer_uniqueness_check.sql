-- Problems that make a boundary layer unsafe to join.
SELECT 'state' AS layer, 'dup_id' AS kind, stusps AS key_text, count(*) AS n FROM state_layer GROUP BY stusps HAVING count(*) >= 2
UNION ALL SELECT 'county', 'dup_id', county_geoid, count(*) FROM county_layer GROUP BY county_geoid HAVING count(*) >= 2
UNION ALL SELECT 'county', 'dup_name', stusps || '|' || name, count(*) FROM county_layer GROUP BY stusps, name HAVING count(*) >= 2
UNION ALL SELECT 'county', 'no_state', county_geoid, 1 FROM county_layer WHERE stusps NOT IN (SELECT stusps FROM state_layer)
