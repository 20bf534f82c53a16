-- Public-supply withdrawal county report.
WITH r AS (
WITH s AS (
    SELECT sys_id, year,
           CASE WHEN pop IS NULL OR isnan(pop) OR pop IN (999, 888) THEN NULL ELSE pop END AS pop,
           CASE WHEN est_per_capita IS NULL OR isnan(est_per_capita) OR est_per_capita IN (999, 888) THEN NULL ELSE est_per_capita END AS epc
    FROM system_years
)
SELECT x.name AS county, s.year, min(x.state_name) AS state, coalesce(sum(s.pop * s.epc * x.fraction / 1000000), 0.0) AS wdgpd
FROM s JOIN wsa_county_crosswalk x ON x.wsa_agidf = s.sys_id
GROUP BY x.name, s.year
)
SELECT county, state, max(wdgpd) FILTER (WHERE year = 2000) AS wdgpd_2000, max(wdgpd) FILTER (WHERE year = 2001) AS wdgpd_2001, max(wdgpd) FILTER (WHERE year = 2002) AS wdgpd_2002, max(wdgpd) FILTER (WHERE year = 2003) AS wdgpd_2003, max(wdgpd) FILTER (WHERE year = 2004) AS wdgpd_2004, max(wdgpd) FILTER (WHERE year = 2005) AS wdgpd_2005, max(wdgpd) FILTER (WHERE year = 2006) AS wdgpd_2006, max(wdgpd) FILTER (WHERE year = 2007) AS wdgpd_2007, max(wdgpd) FILTER (WHERE year = 2008) AS wdgpd_2008, max(wdgpd) FILTER (WHERE year = 2009) AS wdgpd_2009, max(wdgpd) FILTER (WHERE year = 2010) AS wdgpd_2010, max(wdgpd) FILTER (WHERE year = 2011) AS wdgpd_2011, max(wdgpd) FILTER (WHERE year = 2012) AS wdgpd_2012, max(wdgpd) FILTER (WHERE year = 2013) AS wdgpd_2013, max(wdgpd) FILTER (WHERE year = 2014) AS wdgpd_2014, max(wdgpd) FILTER (WHERE year = 2015) AS wdgpd_2015, max(wdgpd) FILTER (WHERE year = 2016) AS wdgpd_2016, max(wdgpd) FILTER (WHERE year = 2017) AS wdgpd_2017, max(wdgpd) FILTER (WHERE year = 2018) AS wdgpd_2018, max(wdgpd) FILTER (WHERE year = 2019) AS wdgpd_2019, max(wdgpd) FILTER (WHERE year = 2020) AS wdgpd_2020 FROM r GROUP BY county, state
