-- Field soil sites at the surface with the nearest station within 50 km (haversine).
WITH reg AS (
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

), st AS (SELECT station_id, lat, lon FROM reg WHERE lat IS NOT NULL AND lon IS NOT NULL),
r AS (
  SELECT regexp_replace(site, '^\s+|\s+$', '', 'g') AS site,
         TRY_CAST(nullif(regexp_extract(depth_increment, '(\d+)', 1), '') AS INTEGER) AS top,
         latitude AS lat, longitude AS lon, carbon_density_g_cm3 AS cd, bulk_density_g_cm3 AS bd, organic_matter_pct AS om
  FROM core_increments WHERE study = 'field'
), kept AS (SELECT * FROM r WHERE top <= 10),
pos AS (
  SELECT site, lat, lon, row_number() OVER (PARTITION BY site ORDER BY top, lat, lon) AS rn
  FROM kept WHERE lat IS NOT NULL AND lon IS NOT NULL
), s AS (
  SELECT k.site, avg(cd) AS carbon_density, avg(bd) AS bulk_density, avg(om) AS organic_matter,
         any_value(p.lat) AS lat, any_value(p.lon) AS lon
  FROM kept k LEFT JOIN pos p ON p.site = k.site AND p.rn = 1 GROUP BY k.site
), d AS (
  SELECT s.site, st.station_id, 2 * 6371.0 * asin(sqrt(pow(sin(radians(st.lat - s.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(st.lat)) * pow(sin(radians(st.lon - s.lon) / 2), 2))) AS dist FROM s, st
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
), n AS (
  SELECT site, station_id, dist, row_number() OVER (PARTITION BY site ORDER BY dist, station_id) AS rn
  FROM d WHERE dist <= 50
)
SELECT s.*, n.station_id, n.dist AS dist_km FROM s LEFT JOIN n ON n.site = s.site AND n.rn = 1
