-- County names held by two or more layer rows.
SELECT name, count(*) AS n_counties, list_sort(list(stusps)) AS states, list_sort(list(county_geoid)) AS geoids
FROM county_layer GROUP BY name HAVING count(*) >= 2
