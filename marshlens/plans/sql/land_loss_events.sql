-- Water fraction per land/water record and the jump flag against the previous record.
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
