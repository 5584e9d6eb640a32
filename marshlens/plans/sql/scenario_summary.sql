-- Per scenario: stations in the path, high-risk count and the soil carbon of the high-risk ones.
WITH sr AS (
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

), d AS (
  SELECT station_id, CASE WHEN lat IS NULL OR lon IS NULL THEN 999.0 ELSE 2 * 6371.0 * asin(sqrt(pow(sin(radians(lat - 29.3) / 2), 2) + cos(radians(29.3)) * cos(radians(lat)) * pow(sin(radians(lon - -90.3) / 2), 2))) END AS distance_km
  FROM reg
), x AS (
  SELECT sc.scenario, d.station_id, d.distance_km, sc.radius, (sc.lo + sc.hi) / 2 * 1.0 AS surge,
         greatest(0.0, 1 - d.distance_km / sc.radius) AS decay
  FROM d, (VALUES ('Tropical Storm', 0.0, 3.0, 8.0, 150), ('Category 1-2', 1.5, 8.0, 14.0, 200),
          ('Category 3', 3.0, 12.0, 20.0, 280), ('Category 4-5', 4.5, 15.0, 28.0, 350)) AS sc(scenario, category, lo, hi, radius)
)
SELECT scenario, station_id, distance_km, distance_km <= radius AS in_path, surge * decay AS local_surge_ft,
       least(1.0, 0.3 + 0.5 * decay * decay * least(1.0, surge / 20)) AS p_scenario
FROM x

), sm AS (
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

)
SELECT scenario, count(*)::BIGINT AS stations, count(*) FILTER (WHERE p_scenario > 0.6)::BIGINT AS high_risk,
       coalesce(sum(sm.carbon_stock) FILTER (WHERE p_scenario > 0.6), 0.0) AS carbon_at_risk
FROM sr LEFT JOIN sm USING (station_id) WHERE in_path GROUP BY scenario
