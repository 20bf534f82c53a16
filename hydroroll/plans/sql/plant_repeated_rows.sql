-- Plant rows occurring more than once.
SELECT plant_id, year, county, state, count(*) AS n
FROM plant_years GROUP BY plant_id, plant_name, year, county, state, cu_mgd, wd_mgd HAVING count(*) >= 2
