-- Distinct valid scene rows with their UTC year and month.
SELECT DISTINCT scene_id, tile_id, sensed_at, cloudy_pixel_percentage, row, col, scl, b2, b3, b4, b5, b6, b7, b8, b8a, b11, b12,
       year(sensed_at AT TIME ZONE 'UTC')::INTEGER AS year, month(sensed_at AT TIME ZONE 'UTC')::INTEGER AS month
FROM scene_pixels
WHERE scene_id IS NOT NULL AND sensed_at IS NOT NULL AND row BETWEEN 0 AND 6599 AND col BETWEEN 0 AND 16895
  AND scl BETWEEN 0 AND 11
