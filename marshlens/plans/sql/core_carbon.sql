-- Per core site: surface means, mean per-sample carbon product and modal habitat.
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
