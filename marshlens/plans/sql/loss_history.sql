-- Ever lost land, latest water share and recent loss-event rate per station.
WITH e AS (
WITH k AS (SELECT *, regexp_replace(crms_site, '^\s+|\s+$', '', 'g') AS t FROM land_water),
r AS (
  SELECT CASE WHEN split_part(t, '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(t, '-'), 1, 3), '-')
              ELSE split_part(t, '-', 1) END AS station_id,
         map_year, land_acres, water_acres,
         CASE WHEN land_acres + water_acres <> 0 THEN water_acres / (land_acres + water_acres) END AS water_fraction
  FROM k
)
SELECT station_id, map_year, land_acres, water_acres, water_fraction,
       CASE WHEN water_fraction - lag(water_fraction) OVER (PARTITION BY station_id
              ORDER BY map_year, land_acres NULLS FIRST, water_acres NULLS FIRST) > 0.05 THEN 1 ELSE 0 END AS land_loss
FROM r

)
SELECT station_id, max(land_loss) AS ever_lost_land,
       arg_max(water_fraction, (map_year, land_acres IS NOT NULL, land_acres, water_acres IS NOT NULL, water_acres))
         FILTER (WHERE water_fraction IS NOT NULL) AS water_fraction_latest,
       CASE WHEN sum(CASE WHEN map_year >= 2015 THEN land_loss ELSE 0 END) > 0 THEN 1 ELSE 0 END AS recent_land_loss_binary,
       coalesce(sum(CASE WHEN map_year >= 2015 THEN land_loss ELSE 0 END)::DOUBLE
                / nullif(sum(CASE WHEN map_year >= 2015 THEN 1 ELSE 0 END), 0), 0.0) AS recent_loss_rate
FROM e GROUP BY station_id
