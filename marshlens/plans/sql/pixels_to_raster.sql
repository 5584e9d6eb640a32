-- Cells back to 256-cell strips with -9999 for missing cells and values.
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

), strips AS (SELECT DISTINCT row, (col // 256) * 256 AS col0 FROM cells),
g AS (SELECT s.row, s.col0, s.col0 + i AS col FROM strips s, range(0, 256) t(i))
SELECT g.row::INTEGER AS row, g.col0::INTEGER AS col0,
       list(coalesce(c.ndvi, -9999)::FLOAT ORDER BY g.col) AS ndvi,
       list(coalesce(c.ndwi, -9999)::FLOAT ORDER BY g.col) AS ndwi,
       list(coalesce(c.evi, -9999)::FLOAT ORDER BY g.col) AS evi,
       list(coalesce(c.b8, -9999)::FLOAT ORDER BY g.col) AS b8,
       list(coalesce(c.b11, -9999)::FLOAT ORDER BY g.col) AS b11,
       list(coalesce(c.b12, -9999)::FLOAT ORDER BY g.col) AS b12,
       list(coalesce(c.elevation, -9999)::FLOAT ORDER BY g.col) AS elevation
FROM g LEFT JOIN cells c ON c.row = g.row AND c.col = g.col GROUP BY g.row, g.col0
