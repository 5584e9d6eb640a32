-- Mean surface bulk density and organic matter per station and the carbon stock they imply.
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
