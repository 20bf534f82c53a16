-- Public-supply consumption county report.
WITH r AS (
WITH v AS (
    SELECT wsa_agidf, year,
           CASE WHEN ps_cu_m3_mtot IS NULL OR isnan(ps_cu_m3_mtot) OR ps_cu_m3_mtot IN (999, 888) THEN NULL
                ELSE ps_cu_m3_mtot / 3785.41178 / day(last_day(make_date(year, month, 1))) END AS r
    FROM supply_volumes WHERE wsa_agidf IS NOT NULL
)
SELECT x.name AS county, v.year, min(x.state_name) AS state, coalesce(sum(v.r), 0.0) / 1000000 AS cumgd
FROM v JOIN wsa_county_crosswalk x ON x.wsa_agidf = v.wsa_agidf
GROUP BY x.name, v.year
)
SELECT county, state, max(cumgd) FILTER (WHERE year = 2000) AS cumgd2000, max(cumgd) FILTER (WHERE year = 2001) AS cumgd2001, max(cumgd) FILTER (WHERE year = 2002) AS cumgd2002, max(cumgd) FILTER (WHERE year = 2003) AS cumgd2003, max(cumgd) FILTER (WHERE year = 2004) AS cumgd2004, max(cumgd) FILTER (WHERE year = 2005) AS cumgd2005, max(cumgd) FILTER (WHERE year = 2006) AS cumgd2006, max(cumgd) FILTER (WHERE year = 2007) AS cumgd2007, max(cumgd) FILTER (WHERE year = 2008) AS cumgd2008, max(cumgd) FILTER (WHERE year = 2009) AS cumgd2009, max(cumgd) FILTER (WHERE year = 2010) AS cumgd2010, max(cumgd) FILTER (WHERE year = 2011) AS cumgd2011, max(cumgd) FILTER (WHERE year = 2012) AS cumgd2012, max(cumgd) FILTER (WHERE year = 2013) AS cumgd2013, max(cumgd) FILTER (WHERE year = 2014) AS cumgd2014, max(cumgd) FILTER (WHERE year = 2015) AS cumgd2015, max(cumgd) FILTER (WHERE year = 2016) AS cumgd2016, max(cumgd) FILTER (WHERE year = 2017) AS cumgd2017, max(cumgd) FILTER (WHERE year = 2018) AS cumgd2018, max(cumgd) FILTER (WHERE year = 2019) AS cumgd2019, max(cumgd) FILTER (WHERE year = 2020) AS cumgd2020 FROM r GROUP BY county, state
