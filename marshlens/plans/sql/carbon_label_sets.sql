-- Core-study labels merged by station and split into training and validation, plus field sites.
WITH cc AS (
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

), rs AS (
SELECT CASE WHEN regexp_full_match(regexp_replace(site, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN printf('CRMS%04d', regexp_replace(site, '^\s+|\s+$', '', 'g')::BIGINT) ELSE regexp_replace(site, '^\s+|\s+$', '', 'g') END AS station_id, max(cs137_bq_kg) AS cs137_max, avg(pb210_excess_bq_kg) AS pb210_excess_mean
FROM core_increments WHERE study = 'core' GROUP BY 1

), hc AS (
SELECT CASE WHEN regexp_full_match(regexp_replace(site, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN printf('CRMS%04d', regexp_replace(site, '^\s+|\s+$', '', 'g')::BIGINT) ELSE regexp_replace(site, '^\s+|\s+$', '', 'g') END AS station_id, (CASE WHEN y1956 IS NOT NULL AND y1968 IS NOT NULL AND y1956 <> y1968 THEN 1 ELSE 0 END + CASE WHEN y1968 IS NOT NULL AND y1978 IS NOT NULL AND y1968 <> y1978 THEN 1 ELSE 0 END + CASE WHEN y1978 IS NOT NULL AND y1988 IS NOT NULL AND y1978 <> y1988 THEN 1 ELSE 0 END + CASE WHEN y1988 IS NOT NULL AND y1997 IS NOT NULL AND y1988 <> y1997 THEN 1 ELSE 0 END + CASE WHEN y1997 IS NOT NULL AND y2001 IS NOT NULL AND y1997 <> y2001 THEN 1 ELSE 0 END + CASE WHEN y2001 IS NOT NULL AND y2007 IS NOT NULL AND y2001 <> y2007 THEN 1 ELSE 0 END + CASE WHEN y2007 IS NOT NULL AND y2014 IS NOT NULL AND y2007 <> y2014 THEN 1 ELSE 0 END)::INTEGER AS n_changes,
       CASE y2014 WHEN 1 THEN 'Fresh' WHEN 2 THEN 'Intermediate' WHEN 3 THEN 'Brackish' WHEN 4 THEN 'Saline' END AS marsh_type_2014
FROM habitat_history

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

), fs AS (
WITH reg AS (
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

), st AS (SELECT station_id, lat, lon FROM reg WHERE lat IS NOT NULL AND lon IS NOT NULL),
r AS (
  SELECT regexp_replace(site, '^\s+|\s+$', '', 'g') AS site,
         TRY_CAST(nullif(regexp_extract(depth_increment, '(\d+)', 1), '') AS INTEGER) AS top,
         latitude AS lat, longitude AS lon, carbon_density_g_cm3 AS cd, bulk_density_g_cm3 AS bd, organic_matter_pct AS om
  FROM core_increments WHERE study = 'field'
), kept AS (SELECT * FROM r WHERE top <= 10),
pos AS (
  SELECT site, lat, lon, row_number() OVER (PARTITION BY site ORDER BY top, lat, lon) AS rn
  FROM kept WHERE lat IS NOT NULL AND lon IS NOT NULL
), s AS (
  SELECT k.site, avg(cd) AS carbon_density, avg(bd) AS bulk_density, avg(om) AS organic_matter,
         any_value(p.lat) AS lat, any_value(p.lon) AS lon
  FROM kept k LEFT JOIN pos p ON p.site = k.site AND p.rn = 1 GROUP BY k.site
), d AS (
  SELECT s.site, st.station_id, 2 * 6371.0 * asin(sqrt(pow(sin(radians(st.lat - s.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(st.lat)) * pow(sin(radians(st.lon - s.lon) / 2), 2))) AS dist FROM s, st
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
), n AS (
  SELECT site, station_id, dist, row_number() OVER (PARTITION BY site ORDER BY dist, station_id) AS rn
  FROM d WHERE dist <= 50
)
SELECT s.*, n.station_id, n.dist AS dist_km FROM s LEFT JOIN n ON n.site = s.site AND n.rn = 1

), m AS (
  SELECT station_id, cc.carbon_stock, cc.bulk_density, cc.organic_matter, cc.habitat, rs.cs137_max, rs.pb210_excess_mean,
         hc.n_changes, hc.marsh_type_2014
  FROM cc FULL OUTER JOIN rs USING (station_id) FULL OUTER JOIN hc USING (station_id)
)
SELECT m.station_id, CASE WHEN starts_with(m.station_id, 'CRMS') THEN 'training' ELSE 'validation' END AS label_set,
       carbon_stock, bulk_density, organic_matter, habitat, cs137_max, pb210_excess_mean, n_changes, marsh_type_2014,
       NULL::DOUBLE AS carbon_density, reg.lat, reg.lon
FROM m LEFT JOIN reg USING (station_id)
UNION ALL
SELECT site, 'validation', NULL, bulk_density, organic_matter, NULL, NULL, NULL, NULL, NULL, carbon_density, lat, lon FROM fs
