-- Nearest located station of every grid cell by planar kilometres.
WITH cells AS (
WITH c AS (
  SELECT row, col0 + i AS col,
         CASE WHEN isnan(ndvi[i + 1]) OR ndvi[i + 1] < -9000 THEN NULL ELSE ndvi[i + 1]::DOUBLE END AS ndvi,
         CASE WHEN isnan(ndwi[i + 1]) OR ndwi[i + 1] < -9000 THEN NULL ELSE ndwi[i + 1]::DOUBLE END AS ndwi,
         CASE WHEN isnan(evi[i + 1]) OR evi[i + 1] < -9000 THEN NULL ELSE evi[i + 1]::DOUBLE END AS evi,
         CASE WHEN isnan(b8[i + 1]) OR b8[i + 1] < -9000 THEN NULL ELSE b8[i + 1]::DOUBLE END AS b8,
         CASE WHEN isnan(b11[i + 1]) OR b11[i + 1] < -9000 THEN NULL ELSE b11[i + 1]::DOUBLE END AS b11,
         CASE WHEN isnan(b12[i + 1]) OR b12[i + 1] < -9000 THEN NULL ELSE b12[i + 1]::DOUBLE END AS b12,
         CASE WHEN isnan(elevation[i + 1]) OR elevation[i + 1] < -9000 THEN NULL ELSE elevation[i + 1]::DOUBLE END AS elevation
  FROM (SELECT *, unnest(range(len(ndvi))) AS i FROM grid_strips)
)
SELECT row::INTEGER AS row, col::INTEGER AS col, 30.5 - (row + 0.5) * 2 / 2200 AS lat, -93.5 + (col + 0.5) * 5 / 5632 AS lon,
       ndvi, ndwi, evi, b8, b11, b12, elevation
FROM c WHERE ndvi IS NOT NULL OR ndwi IS NOT NULL OR evi IS NOT NULL OR b8 IS NOT NULL OR b11 IS NOT NULL OR b12 IS NOT NULL OR elevation IS NOT NULL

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

), st AS (SELECT station_id, lat, lon FROM reg WHERE lat IS NOT NULL AND lon IS NOT NULL),
d AS (
  SELECT c.row, c.col, s.station_id, 111 * sqrt(pow(s.lat - c.lat, 2) + pow(s.lon - c.lon, 2)) AS dist_km FROM cells c, st s
)
SELECT row, col, station_id, dist_km FROM (
  SELECT *, row_number() OVER (PARTITION BY row, col ORDER BY dist_km, station_id) AS rn FROM d
) WHERE rn = 1
