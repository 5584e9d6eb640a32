-- Distinct clear-sky scene pixels with scaled bands and indices.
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
)
SELECT scene_id, sensed_at, row, col, b2, b3, b4, b5, b6, b7, b8, b8a, b11, b12, ndvi, ndwi, evi FROM m
