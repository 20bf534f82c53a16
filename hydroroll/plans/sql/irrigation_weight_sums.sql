-- Per watershed and year: county shares of the irrigation crosswalk with no-data codes read as 0.
WITH w AS (
    SELECT huc12, county_geoid, CAST(unnest(range(2000, 2021)) AS INTEGER) AS year, unnest([frac_area_2000, frac_area_2001, frac_area_2002, frac_area_2003, frac_area_2004, frac_area_2005, frac_area_2006, frac_area_2007, frac_area_2008, frac_area_2009, frac_area_2010, frac_area_2011, frac_area_2012, frac_area_2013, frac_area_2014, frac_area_2015, frac_area_2016, frac_area_2017, frac_area_2018, frac_area_2019, frac_area_2020]) AS frac
    FROM irrigation_crosswalk
)
SELECT huc12, year, count(DISTINCT county_geoid) AS n_counties,
       coalesce(sum(CASE WHEN frac IN (999, 888) THEN 0.0 ELSE frac END), 0.0) AS share_sum,
       count(*) FILTER (WHERE frac IN (999, 888)) AS n_codes, count(*) FILTER (WHERE frac IS NULL) AS n_null,
       abs(coalesce(sum(CASE WHEN frac IN (999, 888) THEN 0.0 ELSE frac END), 0.0) - 1) > 1e-6 AS off
FROM w GROUP BY huc12, year
