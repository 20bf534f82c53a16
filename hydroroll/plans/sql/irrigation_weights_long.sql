-- The irrigation crosswalk as one row per input row and year, no-data shares as 0.
SELECT huc12, county_geoid, county_name, year, CASE WHEN frac IN (999, 888) THEN 0.0 ELSE frac END AS frac_area
FROM (SELECT huc12, county_geoid, county_name, CAST(unnest(range(2000, 2021)) AS INTEGER) AS year, unnest([frac_area_2000, frac_area_2001, frac_area_2002, frac_area_2003, frac_area_2004, frac_area_2005, frac_area_2006, frac_area_2007, frac_area_2008, frac_area_2009, frac_area_2010, frac_area_2011, frac_area_2012, frac_area_2013, frac_area_2014, frac_area_2015, frac_area_2016, frac_area_2017, frac_area_2018, frac_area_2019, frac_area_2020]) AS frac
      FROM irrigation_crosswalk)
