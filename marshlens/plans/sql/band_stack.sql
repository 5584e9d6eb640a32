-- July 2023 composite bands at the scene pixel holding each grid-cell centre.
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
), cells AS (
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

), t AS (
  SELECT row, col, elevation, floor((30.5 - lat) / (2 / 6600))::INTEGER AS srow, floor((lon + 93.5) / (5 / 16896))::INTEGER AS scol
  FROM cells
), j AS (SELECT * FROM comp WHERE year = 2023 AND month = 7)
SELECT t.row, t.col, j.ndvi, j.ndwi, j.evi, j.b8, j.b11, j.b12, t.elevation
FROM t LEFT JOIN j ON j.row = t.srow AND j.col = t.scol
