-- Stations with and without significant land loss.
WITH s AS (
WITH k AS (SELECT *, regexp_replace(crms_site, '^\s+|\s+$', '', 'g') AS t FROM land_water WHERE map_year >= 2015),
y AS (
  SELECT CASE WHEN split_part(t, '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
              THEN array_to_string(list_slice(string_split(t, '-'), 1, 3), '-')
              ELSE split_part(t, '-', 1) END AS station_id, map_year, avg(land_acres) AS land
  FROM k GROUP BY 1, 2
), s AS (
  SELECT station_id, arg_min(land, map_year) FILTER (WHERE land IS NOT NULL) AS f,
         arg_max(land, map_year) FILTER (WHERE land IS NOT NULL) AS l, count(land) AS n
  FROM y GROUP BY station_id
), f AS (
  SELECT station_id,
         CASE WHEN n < 2 THEN 0.0
              WHEN f = 0 THEN CASE WHEN l > 0 THEN 0.0 END
              ELSE greatest((f - l) / f, 0.0) END AS loss_fraction
  FROM s
)
SELECT station_id, loss_fraction,
       CASE WHEN loss_fraction <= 0.05 THEN 'LOW' WHEN loss_fraction <= 0.20 THEN 'MODERATE'
            WHEN loss_fraction IS NOT NULL THEN 'HIGH' END AS loss_severity
FROM f

)
SELECT station_id, CASE WHEN loss_severity = 'LOW' THEN 'no_loss' ELSE 'loss' END AS cohort
FROM s WHERE loss_severity IS NOT NULL
