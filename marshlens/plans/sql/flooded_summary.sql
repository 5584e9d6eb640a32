-- Median yearly percent of time flooded per station from valid records.
WITH k AS (
  SELECT *, regexp_replace(station_id, '^\s+|\s+$', '', 'g') AS t FROM hydro_yearly
  WHERE pct_time_flooded IS NOT NULL AND pct_time_flooded BETWEEN 0 AND 100
    AND (pct_time_flooded > 0 OR pct_water_level_complete > 0)
), y AS (
  SELECT CASE WHEN split_part(t, '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(t, '-'), 1, 3), '-')
              ELSE split_part(t, '-', 1) END AS station_id, year, avg(pct_time_flooded) AS f
  FROM k GROUP BY 1, 2
)
SELECT station_id, median(f) AS percent_flooded, count(*)::BIGINT AS n_years FROM y GROUP BY station_id
