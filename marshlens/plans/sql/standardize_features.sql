-- Z-scores of the yearly hydrology means over all station-years.
WITH y AS (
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

), s AS (
  SELECT avg(salinity_annual_mean) ms, stddev_pop(salinity_annual_mean) ss,
         avg(flood_depth_annual_mean) mf, stddev_pop(flood_depth_annual_mean) sf,
         avg(tidal_amplitude_annual_mean) mt, stddev_pop(tidal_amplitude_annual_mean) st,
         avg(water_temp_annual_mean) mw, stddev_pop(water_temp_annual_mean) sw
  FROM y
)
SELECT station_id, year,
       (salinity_annual_mean - ms) / CASE WHEN ss = 0 THEN 1 ELSE ss END AS z_salinity,
       (flood_depth_annual_mean - mf) / CASE WHEN sf = 0 THEN 1 ELSE sf END AS z_flood_depth,
       (tidal_amplitude_annual_mean - mt) / CASE WHEN st = 0 THEN 1 ELSE st END AS z_tidal_amplitude,
       (water_temp_annual_mean - mw) / CASE WHEN sw = 0 THEN 1 ELSE sw END AS z_water_temp
FROM y, s
