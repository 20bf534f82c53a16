-- Thermoelectric county report.
WITH r AS (
WITH p AS (
    SELECT year, county, state,
           CASE WHEN cu_mgd IS NULL OR isnan(cu_mgd) OR cu_mgd IN (999, 888) THEN NULL ELSE cu_mgd END AS cu,
           CASE WHEN wd_mgd IS NULL OR isnan(wd_mgd) OR wd_mgd IN (999, 888) THEN NULL ELSE wd_mgd END AS wd
    FROM plant_years
)
SELECT p.county, p.year, min(p.state) AS state, coalesce(sum(p.cu), 0.0) AS cumgd, coalesce(sum(p.wd), 0.0) AS wdmgd
FROM p JOIN county_layer l ON l.name = p.county
GROUP BY p.county, p.year
)
SELECT county, max(cumgd) FILTER (WHERE year = 2008) AS cumgd2008, max(cumgd) FILTER (WHERE year = 2009) AS cumgd2009, max(cumgd) FILTER (WHERE year = 2010) AS cumgd2010, max(cumgd) FILTER (WHERE year = 2011) AS cumgd2011, max(cumgd) FILTER (WHERE year = 2012) AS cumgd2012, max(cumgd) FILTER (WHERE year = 2013) AS cumgd2013, max(cumgd) FILTER (WHERE year = 2014) AS cumgd2014, max(cumgd) FILTER (WHERE year = 2015) AS cumgd2015, max(cumgd) FILTER (WHERE year = 2016) AS cumgd2016, max(cumgd) FILTER (WHERE year = 2017) AS cumgd2017, max(cumgd) FILTER (WHERE year = 2018) AS cumgd2018, max(cumgd) FILTER (WHERE year = 2019) AS cumgd2019, max(cumgd) FILTER (WHERE year = 2020) AS cumgd2020,
       max(wdmgd) FILTER (WHERE year = 2008) AS wdmgd2008, max(wdmgd) FILTER (WHERE year = 2009) AS wdmgd2009, max(wdmgd) FILTER (WHERE year = 2010) AS wdmgd2010, max(wdmgd) FILTER (WHERE year = 2011) AS wdmgd2011, max(wdmgd) FILTER (WHERE year = 2012) AS wdmgd2012, max(wdmgd) FILTER (WHERE year = 2013) AS wdmgd2013, max(wdmgd) FILTER (WHERE year = 2014) AS wdmgd2014, max(wdmgd) FILTER (WHERE year = 2015) AS wdmgd2015, max(wdmgd) FILTER (WHERE year = 2016) AS wdmgd2016, max(wdmgd) FILTER (WHERE year = 2017) AS wdmgd2017, max(wdmgd) FILTER (WHERE year = 2018) AS wdmgd2018, max(wdmgd) FILTER (WHERE year = 2019) AS wdmgd2019, max(wdmgd) FILTER (WHERE year = 2020) AS wdmgd2020
FROM r GROUP BY county
