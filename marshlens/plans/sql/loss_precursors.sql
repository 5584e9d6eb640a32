-- Vegetation-decline and flooding-rise precursors among land-loss stations.
WITH d AS (
  SELECT DISTINCT scene_id, tile_id, sensed_at, cloudy_pixel_percentage, row, col, scl, b2, b3, b4, b5, b6, b7, b8, b8a, b11, b12
  FROM scene_pixels WHERE cloudy_pixel_percentage < 20 AND scl NOT IN (3, 8, 9, 10)
), s AS (
  SELECT scene_id, tile_id, sensed_at, row, col, b2 / 10000.0 AS b2, b3 / 10000.0 AS b3, b4 / 10000.0 AS b4, b5 / 10000.0 AS b5, b6 / 10000.0 AS b6, b7 / 10000.0 AS b7, b8 / 10000.0 AS b8, b8a / 10000.0 AS b8a, b11 / 10000.0 AS b11, b12 / 10000.0 AS b12 FROM d
), m AS (
  SELECT *,
         CASE WHEN b8 >= 0 AND b4 >= 0 AND b8 + b4 <> 0 THEN (b8 - b4) / (b8 + b4) END AS ndvi,
         CASE WHEN b3 >= 0 AND b8 >= 0 AND b3 + b8 <> 0 THEN (b3 - b8) / (b3 + b8) END AS ndwi,
         CASE WHEN b8 + 6 * b4 - 7.5 * b2 + 1 <> 0 THEN 2.5 * (b8 - b4) / (b8 + 6 * b4 - 7.5 * b2 + 1) END AS evi
  FROM s
), comp AS (
  SELECT row, col, year(sensed_at AT TIME ZONE 'UTC')::INTEGER AS year, month(sensed_at AT TIME ZONE 'UTC')::INTEGER AS month,
         median(b2) AS b2, median(b3) AS b3, median(b4) AS b4, median(b5) AS b5, median(b6) AS b6, median(b7) AS b7, median(b8) AS b8, median(b8a) AS b8a, median(b11) AS b11, median(b12) AS b12, median(ndvi) AS ndvi, median(ndwi) AS ndwi, median(evi) AS evi, count(*)::BIGINT AS n_obs
  FROM m WHERE year(sensed_at AT TIME ZONE 'UTC') BETWEEN 2017 AND 2024 GROUP BY 1, 2, 3, 4
), reg AS (
WITH k AS (
  SELECT *, regexp_replace(site_id, '^\s+|\s+$', '', 'g') AS t FROM station_registry
), keyed AS (
  SELECT CASE WHEN split_part(t, '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(t, '-'), 1, 3), '-')
              ELSE split_part(t, '-', 1) END AS station_id,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon,
         elevation_m, source_file
  FROM k
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id
      ORDER BY (lat IS NULL OR lon IS NULL), source_file, lat NULLS LAST, lon NULLS LAST) AS rn
  FROM keyed
)
SELECT station_id, lat, lon,
       CASE WHEN elevation_m BETWEEN -10 AND 10 THEN elevation_m END AS elevation_m
FROM ranked WHERE rn = 1

), px AS (
  SELECT station_id, floor((30.5 - lat) / (2 / 6600))::INTEGER AS row, floor((lon + 93.5) / (5 / 16896))::INTEGER AS col
  FROM reg WHERE lat IS NOT NULL AND lon IS NOT NULL
)
, sms AS (SELECT px.station_id, comp.year, comp.month, comp.b2, comp.b3, comp.b4, comp.b5, comp.b6, comp.b7, comp.b8, comp.b8a, comp.b11, comp.b12, comp.ndvi, comp.ndwi, comp.evi
FROM px JOIN comp ON comp.row = px.row AND comp.col = px.col
), hy AS (
WITH h AS (
  SELECT regexp_replace(split_part(station_id, '-', 1), '^\s+|\s+$', '', 'g') AS sid, year,
         avg_salinity_ppt, avg_water_elev_to_marsh_ft, avg_temperature_c,
         CASE WHEN abs(max_water_elev_datum_ft - min_water_elev_datum_ft) <= 10
              THEN abs(max_water_elev_datum_ft - min_water_elev_datum_ft) END AS amp
  FROM hydro_yearly
  WHERE regexp_extract(station_id, '-([A-Z])\d+', 1) = 'H'
    AND (pct_salinity_complete >= 50 OR pct_water_level_complete >= 50
         OR (pct_salinity_complete IS NULL AND pct_water_level_complete IS NULL))
)
SELECT sid AS station_id, year, avg(avg_salinity_ppt) AS salinity_annual_mean,
       avg(avg_water_elev_to_marsh_ft) AS flood_depth_annual_mean, avg(amp) AS tidal_amplitude_annual_mean,
       avg(avg_temperature_c) AS water_temp_annual_mean
FROM h GROUP BY sid, year

), sev AS (
WITH k AS (SELECT *, regexp_replace(crms_site, '^\s+|\s+$', '', 'g') AS t FROM land_water WHERE map_year >= 2015),
y AS (
  SELECT CASE WHEN split_part(t, '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(t, '-'), 1, 3), '-')
              ELSE split_part(t, '-', 1) END AS station_id, map_year, avg(land_acres) AS land
  FROM k GROUP BY 1, 2
), s AS (
  SELECT station_id, arg_min(land, map_year) FILTER (WHERE land IS NOT NULL) AS f,
         arg_max(land, map_year) FILTER (WHERE land IS NOT NULL) AS l, count(land) AS n
  FROM y GROUP BY station_id
), f AS (
  SELECT station_id,
         CASE WHEN n < 2 THEN 0.0
              WHEN f = 0 THEN CASE WHEN l > 0 THEN 0.0 END
              ELSE greatest((f - l) / f, 0.0) END AS loss_fraction
  FROM s
)
SELECT station_id, loss_fraction,
       CASE WHEN loss_fraction <= 0.05 THEN 'LOW' WHEN loss_fraction <= 0.20 THEN 'MODERATE'
            WHEN loss_fraction IS NOT NULL THEN 'HIGH' END AS loss_severity
FROM f

), loss AS (SELECT DISTINCT station_id FROM sev WHERE loss_severity IN ('MODERATE', 'HIGH')),
mm AS (
  SELECT s.station_id, s.year, s.month, s.ndvi, hy.flood_depth_annual_mean AS flood,
         count(*) OVER (PARTITION BY s.station_id) AS n,
         row_number() OVER (PARTITION BY s.station_id ORDER BY s.year DESC, s.month DESC) AS rn
  FROM sms s JOIN loss USING (station_id) LEFT JOIN hy ON hy.station_id = s.station_id AND hy.year = s.year
), t AS (
  SELECT station_id, ndvi - lag(ndvi) OVER w AS dn, flood - lag(flood) OVER w AS df
  FROM mm WHERE n >= 6 AND rn <= 24 WINDOW w AS (PARTITION BY station_id ORDER BY year, month)
), per AS (SELECT station_id, avg(dn) AS mn, avg(df) AS mf FROM t GROUP BY station_id),
tot AS (SELECT count(*) AS n FROM loss)
SELECT 'ndvi_declining_precursor' AS precursor, count(*) FILTER (WHERE mn < -0.02)::BIGINT AS stations,
       CASE WHEN any_value(tot.n) > 0 THEN (count(*) FILTER (WHERE mn < -0.02))::DOUBLE / any_value(tot.n) ELSE 0.0 END AS support
FROM tot LEFT JOIN per ON true
UNION ALL
SELECT 'flood_increasing_precursor', count(*) FILTER (WHERE mf > 0.01)::BIGINT,
       CASE WHEN any_value(tot.n) > 0 THEN (count(*) FILTER (WHERE mf > 0.01))::DOUBLE / any_value(tot.n) ELSE 0.0 END
FROM tot LEFT JOIN per ON true
