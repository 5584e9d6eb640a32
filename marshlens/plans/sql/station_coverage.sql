-- Distinct station keys per ground source and how many match the registry.
WITH r AS (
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

), src AS (
  SELECT DISTINCT 'veg_surveys' AS source, CASE WHEN split_part(regexp_replace(station_id, '^\s+|\s+$', '', 'g'), '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(regexp_replace(station_id, '^\s+|\s+$', '', 'g'), '-'), 1, 3), '-')
              ELSE split_part(regexp_replace(station_id, '^\s+|\s+$', '', 'g'), '-', 1) END AS k FROM veg_surveys
  UNION SELECT DISTINCT 'accretion_plots', CASE WHEN split_part(regexp_replace(site_id, '^\s+|\s+$', '', 'g'), '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(regexp_replace(site_id, '^\s+|\s+$', '', 'g'), '-'), 1, 3), '-')
              ELSE split_part(regexp_replace(site_id, '^\s+|\s+$', '', 'g'), '-', 1) END FROM accretion_plots
  UNION SELECT DISTINCT 'soil_samples', CASE WHEN split_part(regexp_replace(site_id, '^\s+|\s+$', '', 'g'), '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(regexp_replace(site_id, '^\s+|\s+$', '', 'g'), '-'), 1, 3), '-')
              ELSE split_part(regexp_replace(site_id, '^\s+|\s+$', '', 'g'), '-', 1) END FROM soil_samples
  UNION SELECT DISTINCT 'land_water', CASE WHEN split_part(regexp_replace(crms_site, '^\s+|\s+$', '', 'g'), '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(regexp_replace(crms_site, '^\s+|\s+$', '', 'g'), '-'), 1, 3), '-')
              ELSE split_part(regexp_replace(crms_site, '^\s+|\s+$', '', 'g'), '-', 1) END FROM land_water
  UNION SELECT DISTINCT 'hydro_yearly', regexp_replace(split_part(station_id, '-', 1), '^\s+|\s+$', '', 'g')
        FROM hydro_yearly WHERE regexp_extract(station_id, '-([A-Z])\d+', 1) = 'H'
)
SELECT source, count(*)::BIGINT AS stations,
       count(*) FILTER (WHERE k IN (SELECT station_id FROM r))::BIGINT AS matched,
       count(*) FILTER (WHERE k NOT IN (SELECT station_id FROM r))::BIGINT AS unmatched
FROM src WHERE k IS NOT NULL GROUP BY source
