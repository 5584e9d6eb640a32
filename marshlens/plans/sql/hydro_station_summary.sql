-- Per-station median of the yearly hydrology means.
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

)
SELECT station_id, median(salinity_annual_mean) AS salinity_annual_mean,
       median(flood_depth_annual_mean) AS flood_depth_annual_mean,
       median(tidal_amplitude_annual_mean) AS tidal_amplitude_annual_mean,
       median(water_temp_annual_mean) AS water_temp_annual_mean, count(*)::BIGINT AS n_years
FROM y GROUP BY station_id
