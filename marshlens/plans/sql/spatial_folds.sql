-- Spatial fold of each located station from equal-width, right-closed bins.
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

), s AS (SELECT * FROM r WHERE lat IS NOT NULL AND lon IS NOT NULL),
b AS (SELECT min(lat) a0, max(lat) a1, min(lon) o0, max(lon) o1 FROM s),
bins AS (
  SELECT station_id,
         CASE WHEN a1 = a0 THEN 2 ELSE least(greatest(ceil(5 * (lat - a0) / (a1 - a0)) - 1, 0), 4) END::INTEGER AS lat_bin,
         CASE WHEN o1 = o0 THEN 2 ELSE least(greatest(ceil(5 * (lon - o0) / (o1 - o0)) - 1, 0), 4) END::INTEGER AS lon_bin
  FROM s, b
)
SELECT station_id, lat_bin, lon_bin, ((lat_bin * 5 + lon_bin) % 5)::INTEGER AS fold FROM bins
