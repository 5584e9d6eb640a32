-- Stations and mean validated carbon per latest marsh type.
WITH sc AS (
WITH sm AS (
WITH k AS (
  SELECT *, regexp_replace(site_id, '^\s+|\s+$', '', 'g') AS t, regexp_replace(depth_cm, '^\s+|\s+$', '', 'g') AS d
  FROM soil_samples
), kept AS (
  SELECT CASE WHEN split_part(t, '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(t, '-'), 1, 3), '-')
              ELSE split_part(t, '-', 1) END AS station_id, *
  FROM k WHERE regexp_full_match(d, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(d AS DOUBLE) <= 10
)
SELECT station_id, avg(bulk_density_g_cm3) AS bulk_density, avg(organic_matter_pct) AS percent_organic,
       avg(bulk_density_g_cm3) * avg(organic_matter_pct) / 100 AS carbon_stock, count(*)::BIGINT AS n_samples
FROM kept GROUP BY station_id

), cc AS (
WITH r AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(site, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN printf('CRMS%04d', regexp_replace(site, '^\s+|\s+$', '', 'g')::BIGINT) ELSE regexp_replace(site, '^\s+|\s+$', '', 'g') END AS station_id,
         TRY_CAST(nullif(regexp_extract(depth_increment, '(\d+)-(\d+)', 1), '') AS DOUBLE) AS top,
         bulk_density_g_cm3 AS bd, organic_matter_pct AS om, habitat_2014 AS hab
  FROM core_increments WHERE study = 'core'
), s AS (SELECT station_id, count(*) FILTER (WHERE top < 10) AS ns FROM r GROUP BY station_id),
used AS (SELECT r.* FROM r JOIN s USING (station_id) WHERE s.ns = 0 OR r.top < 10),
hab AS (
  SELECT station_id, hab, row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, hab) AS rn
  FROM used WHERE hab IS NOT NULL GROUP BY station_id, hab
)
SELECT u.station_id, avg(bd) AS bulk_density, avg(om) AS organic_matter, avg(bd * om / 100) AS carbon_stock,
       CASE any_value(h.hab) WHEN 1 THEN 'Fresh' WHEN 2 THEN 'Intermediate' WHEN 3 THEN 'Brackish' WHEN 4 THEN 'Saline' END AS habitat,
       count(*)::BIGINT AS n_samples
FROM used u LEFT JOIN hab h ON h.station_id = u.station_id AND h.rn = 1
GROUP BY u.station_id

)
SELECT sm.station_id, sm.carbon_stock, cc.carbon_stock AS core_carbon_stock,
       coalesce(cc.carbon_stock, sm.carbon_stock) AS carbon_stock_validated
FROM sm LEFT JOIN cc ON cc.station_id = sm.station_id

), lm AS (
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
SELECT lm.marsh_type, count(*)::BIGINT AS stations, avg(sc.carbon_stock_validated) AS mean_carbon
FROM sc JOIN lm USING (station_id) GROUP BY lm.marsh_type
