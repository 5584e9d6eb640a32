-- Agreement of each located station's marsh type with its nearest land-cover class.
WITH lm AS (
WITH mby AS (
WITH k AS (
  SELECT *, regexp_replace(station_id, '^\s+|\s+$', '', 'g') AS t FROM veg_surveys
  WHERE marsh_class IS NULL OR NOT contains(lower(marsh_class), 'swamp')
), keyed AS (
  SELECT CASE WHEN split_part(t, '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(t, '-'), 1, 3), '-')
              ELSE split_part(t, '-', 1) END AS sid, veg_year AS year, marsh_class, basin
  FROM k
), groups AS (SELECT DISTINCT sid, year FROM keyed),
cls AS (
  SELECT sid, year, marsh_class, row_number() OVER (PARTITION BY sid, year ORDER BY count(*) DESC, marsh_class) AS rn
  FROM keyed WHERE marsh_class IS NOT NULL GROUP BY sid, year, marsh_class
), bas AS (
  SELECT sid, year, basin, row_number() OVER (PARTITION BY sid, year ORDER BY count(*) DESC, basin) AS rn
  FROM keyed WHERE basin IS NOT NULL GROUP BY sid, year, basin
)
SELECT g.sid AS station_id, g.year, c.marsh_class AS marsh_type, b.basin
FROM groups g
LEFT JOIN cls c ON c.sid = g.sid AND c.year = g.year AND c.rn = 1
LEFT JOIN bas b ON b.sid = g.sid AND b.year = g.year AND b.rn = 1

)
SELECT s.station_id,
       (SELECT marsh_type FROM mby m WHERE m.station_id = s.station_id AND marsh_type IS NOT NULL ORDER BY year DESC LIMIT 1) AS marsh_type,
       (SELECT basin FROM mby m WHERE m.station_id = s.station_id AND basin IS NOT NULL ORDER BY year DESC LIMIT 1) AS basin
FROM (SELECT DISTINCT station_id FROM mby) s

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

), st AS (
  SELECT lm.station_id, lm.marsh_type, reg.lat, reg.lon FROM lm JOIN reg USING (station_id)
  WHERE reg.lat IS NOT NULL AND reg.lon IS NOT NULL
), pts AS (
SELECT lat, lon, ccap_class, CASE ccap_class WHEN 11 THEN 'Fresh' WHEN 13 THEN 'Brackish' WHEN 14 THEN 'Saline' END AS marsh_type
FROM landcover_points WHERE ccap_class IN (11, 13, 14)

), d AS (
  SELECT st.station_id, st.marsh_type, p.marsh_type AS ccap_marsh_type,
         sqrt(pow(p.lat - st.lat, 2) + pow(p.lon - st.lon, 2)) AS ccap_distance_deg,
         row_number() OVER (PARTITION BY st.station_id ORDER BY sqrt(pow(p.lat - st.lat, 2) + pow(p.lon - st.lon, 2)), p.lat, p.lon, p.marsh_type) AS rn
  FROM st, pts p
)
SELECT station_id, marsh_type, ccap_marsh_type, ccap_distance_deg, coalesce(marsh_type = ccap_marsh_type, false) AS marsh_match
FROM d WHERE rn = 1
