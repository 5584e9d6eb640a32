-- NDVI quartiles and whiskers of grid cells per marsh type.
WITH pm AS (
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

), pts AS (
SELECT lat, lon, ccap_class, CASE ccap_class WHEN 11 THEN 'Fresh' WHEN 13 THEN 'Brackish' WHEN 14 THEN 'Saline' END AS marsh_type
FROM landcover_points WHERE ccap_class IN (11, 13, 14)

), near AS (
  SELECT c.row, c.col, p.marsh_type, sqrt(pow(p.lat - c.lat, 2) + pow(p.lon - c.lon, 2)) AS d,
         row_number() OVER (PARTITION BY c.row, c.col ORDER BY sqrt(pow(p.lat - c.lat, 2) + pow(p.lon - c.lon, 2)), p.lat, p.lon, p.marsh_type) AS rn
  FROM cells c JOIN pts p ON abs(p.lat - c.lat) <= 0.005 AND abs(p.lon - c.lon) <= 0.005
  WHERE sqrt(pow(p.lat - c.lat, 2) + pow(p.lon - c.lon, 2)) <= 0.005
)
SELECT c.row, c.col,
       coalesce(n.marsh_type, CASE WHEN c.ndvi IS NULL THEN 'Unknown' WHEN c.ndvi >= 0.55 THEN 'Fresh'
                WHEN c.ndvi >= 0.35 THEN 'Intermediate' WHEN c.ndvi >= 0.20 THEN 'Brackish' ELSE 'Saline' END) AS marsh_type,
       n.d AS ccap_distance_deg
FROM cells c LEFT JOIN near n ON n.row = c.row AND n.col = c.col AND n.rn = 1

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

), v AS (SELECT pm.marsh_type, c.ndvi FROM cells c JOIN pm USING (row, col) WHERE c.ndvi IS NOT NULL),
q AS (
  SELECT marsh_type, quantile_cont(ndvi, 0.25) AS q1, quantile_cont(ndvi, 0.5) AS median, quantile_cont(ndvi, 0.75) AS q3,
         count(*)::BIGINT AS n
  FROM v GROUP BY marsh_type
)
SELECT q.marsh_type, q1, median, q3,
       min(v.ndvi) FILTER (WHERE v.ndvi >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v.ndvi) FILTER (WHERE v.ndvi <= q3 + 1.5 * (q3 - q1)) AS upper_whisker, n
FROM q JOIN v USING (marsh_type) GROUP BY q.marsh_type, q1, median, q3, n
