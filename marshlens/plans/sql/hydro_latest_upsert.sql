-- Latest received hydrology row per trimmed sensor id and year.
WITH r AS (
  SELECT * REPLACE (regexp_replace(station_id, '^\s+|\s+$', '', 'g') AS station_id) FROM hydro_yearly
)
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, year ORDER BY received_at DESC) AS rn FROM r
) WHERE rn = 1
