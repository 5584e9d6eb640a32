-- Cells that were land in some year and water in their latest observed year.
WITH c AS (
  SELECT mosaic_year AS year, row, col0 + i AS col, ndwi[i + 1] AS v
  FROM (SELECT *, unnest(range(len(ndwi))) AS i FROM coast_mosaics)
), seen AS (
  SELECT year, row, col, v > 0 AS water FROM c WHERE v IS NOT NULL AND NOT isnan(v) AND v >= -9000
), land AS (
  SELECT row, col, max(year) AS last_land_year FROM seen WHERE NOT water GROUP BY row, col
)
SELECT s.row::BIGINT AS row, s.col::BIGINT AS col, 30.5 - (s.row + 0.5) * 2 / 2200 AS lat, -93.5 + (s.col + 0.5) * 5 / 5632 AS lon,
       last_land_year, min(year) AS conversion_year, count(*) AS water_years
FROM seen s JOIN land l ON s.row = l.row AND s.col = l.col AND s.year > l.last_land_year
GROUP BY s.row, s.col, last_land_year
