-- Rise of the yearly mean water level by least squares, against the median accretion of the station.
WITH a AS (
  SELECT regexp_replace(site_id, '^\s+|\s+$', '', 'g') AS t, fullterm_mm_yr AS x FROM accretion_plots
), accretion AS (
  SELECT CASE WHEN split_part(t, '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(t, '-'), 1, 3), '-')
              ELSE split_part(t, '-', 1) END AS station_id, median(x) AS accretion_median
  FROM a GROUP BY 1
), h AS (
  SELECT *, regexp_replace(station_id, '^\s+|\s+$', '', 'g') AS t FROM hydro_yearly
  WHERE regexp_extract(station_id, '-([A-Z])\d+', 1) = 'H' AND mean_water_elev_navd88_ft IS NOT NULL
    AND (pct_salinity_complete >= 50 OR pct_water_level_complete >= 50
         OR (pct_salinity_complete IS NULL AND pct_water_level_complete IS NULL))
), y AS (
  SELECT CASE WHEN split_part(t, '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(t, '-'), 1, 3), '-')
              ELSE split_part(t, '-', 1) END AS station_id, year, avg(mean_water_elev_navd88_ft) AS level,
         max(CASE WHEN geoid ILIKE '%GEOID99%' THEN 1 ELSE 0 END) AS old
  FROM h GROUP BY 1, 2
), s AS (
  SELECT station_id, count(*) AS n_years, sum(old)::BIGINT AS old_datum_years,
         CASE WHEN count(*) > 1 THEN covar_pop(level, year) / var_pop(year) * 304.8 END AS water_rise_mm_yr
  FROM y GROUP BY station_id
)
SELECT s.station_id, n_years, old_datum_years, water_rise_mm_yr, accretion_median,
       accretion_median - water_rise_mm_yr AS balance_mm_yr
FROM s LEFT JOIN accretion a ON s.station_id = a.station_id
