-- Stations whose latest marsh type maps to a habitat group.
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

)
SELECT station_id, marsh_type,
       CASE WHEN marsh_type IN ('Fresh', 'Freshwater', 'Intermediate') THEN 'freshwater_intermediate'
            WHEN marsh_type = 'Brackish' THEN 'brackish'
            WHEN marsh_type = 'Saline' THEN 'saline' END AS habitat
FROM lm WHERE marsh_type IN ('Fresh', 'Freshwater', 'Intermediate', 'Brackish', 'Saline')
