-- Class of every land-cover point in the 2010 and 2016 surveys, and whether it changed.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id, survey_year ORDER BY ccap_class NULLS LAST, lat, lon) AS rn
  FROM landcover_surveys
), b AS (SELECT * FROM ranked WHERE rn = 1 AND survey_year = 2010),
a AS (SELECT * FROM ranked WHERE rn = 1 AND survey_year = 2016),
names AS (SELECT * FROM (VALUES (9, 'Swamp'), (10, 'Swamp'), (12, 'Swamp'), (11, 'Fresh'), (13, 'Brackish'), (14, 'Saline'), (21, 'Water')) t(code, name))
SELECT coalesce(a.point_id, b.point_id) AS point_id, coalesce(a.lat, b.lat) AS lat, coalesce(a.lon, b.lon) AS lon,
       b.ccap_class AS class_before, a.ccap_class AS class_after,
       (SELECT name FROM names WHERE code = b.ccap_class) AS marsh_before,
       (SELECT name FROM names WHERE code = a.ccap_class) AS marsh_after,
       b.ccap_class <> a.ccap_class AS changed
FROM b FULL JOIN a ON a.point_id = b.point_id
