-- Million gallons by state of the watershed and state of the service area.
WITH v AS (
    SELECT lpad(CAST(CAST(floor(TRY_CAST(trim(huc12) AS DOUBLE)) AS BIGINT) AS VARCHAR),
                CAST(greatest(length(CAST(CAST(floor(TRY_CAST(trim(huc12) AS DOUBLE)) AS BIGINT) AS VARCHAR)), 12) AS INTEGER), '0') AS unit,
           wsa_agidf, year, ps_cu_m3_mtot / 3785.41178 AS mg
    FROM supply_volumes
    WHERE ps_cu_m3_mtot IS NOT NULL AND NOT isnan(ps_cu_m3_mtot) AND ps_cu_m3_mtot NOT IN (999, 888)
), origin AS (
    SELECT huc12, stusps, frac2 FROM state_crosswalk WHERE frac2 IS NOT NULL AND NOT isnan(frac2)
), destination AS (
    SELECT w.wsa_agidf, l.stusps, w.fraction
    FROM wsa_county_crosswalk w JOIN county_layer l USING (county_geoid)
    WHERE w.fraction IS NOT NULL AND NOT isnan(w.fraction)
)
SELECT o.stusps AS from_state, d.stusps AS to_state, v.year, sum(v.mg * coalesce(o.frac2, 1) * coalesce(d.fraction, 1)) AS mg
FROM v LEFT JOIN origin o ON o.huc12 = v.unit LEFT JOIN destination d ON d.wsa_agidf = v.wsa_agidf
GROUP BY ALL
