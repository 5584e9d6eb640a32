-- Blue-green map colour of each located station's validated carbon.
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

), r AS (
  SELECT sc.station_id, reg.lat, reg.lon, sc.carbon_stock_validated AS carbon
  FROM sc JOIN reg USING (station_id)
  WHERE sc.carbon_stock_validated IS NOT NULL AND reg.lat IS NOT NULL AND reg.lon IS NOT NULL
), b AS (SELECT min(carbon) AS lo, max(carbon) AS hi FROM r),
n AS (SELECT r.*, least(greatest((carbon - lo) / (hi - lo + 1e-9), 0.0), 1.0) AS t FROM r, b)
SELECT station_id, lat, lon, carbon,
       printf('#%02x%02x%02x', floor(20 + 10 * (1 - t))::INTEGER, floor(80 + 120 * t)::INTEGER, floor(160 + 90 * t)::INTEGER) AS color
FROM n
