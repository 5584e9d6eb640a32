-- Frequent itemsets of up to four items.
WITH RECURSIVE b AS (
  SELECT row_number() OVER () AS bid, items FROM (
WITH hy AS (
WITH h AS (
  SELECT regexp_replace(split_part(station_id, '-', 1), '^\s+|\s+$', '', 'g') AS sid, year,
         avg_salinity_ppt, avg_water_elev_to_marsh_ft, avg_temperature_c,
         CASE WHEN abs(max_water_elev_datum_ft - min_water_elev_datum_ft) <= 10
              THEN abs(max_water_elev_datum_ft - min_water_elev_datum_ft) END AS amp
  FROM hydro_yearly
  WHERE regexp_extract(station_id, '-([A-Z])\d+', 1) = 'H'
    AND (pct_salinity_complete >= 50 OR pct_water_level_complete >= 50
         OR (pct_salinity_complete IS NULL AND pct_water_level_complete IS NULL))
)
SELECT sid AS station_id, year, avg(avg_salinity_ppt) AS salinity_annual_mean,
       avg(avg_water_elev_to_marsh_ft) AS flood_depth_annual_mean, avg(amp) AS tidal_amplitude_annual_mean,
       avg(avg_temperature_c) AS water_temp_annual_mean
FROM h GROUP BY sid, year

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

), sev AS (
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

), r AS (
  SELECT hy.station_id, hy.year,
    list_filter([
      CASE WHEN flood_depth_annual_mean <= -0.18 THEN 'flood_low' WHEN flood_depth_annual_mean <= 0.39 THEN 'flood_moderate'
           WHEN flood_depth_annual_mean IS NOT NULL THEN 'flood_high' END,
      CASE WHEN salinity_annual_mean < 0 THEN NULL WHEN salinity_annual_mean <= 0.5 THEN 'sal_fresh'
           WHEN salinity_annual_mean <= 8 THEN 'sal_brackish' WHEN salinity_annual_mean IS NOT NULL THEN 'sal_saline' END,
      CASE WHEN tidal_amplitude_annual_mean < 0 THEN NULL WHEN tidal_amplitude_annual_mean <= 2.5 THEN 'tide_low'
           WHEN tidal_amplitude_annual_mean <= 5.5 THEN 'tide_moderate' WHEN tidal_amplitude_annual_mean IS NOT NULL THEN 'tide_high' END,
      'marsh_' || lower(lm.marsh_type),
      CASE WHEN sev.loss_severity = 'LOW' THEN 'loss_stable' WHEN sev.loss_severity IN ('MODERATE', 'HIGH') THEN 'loss_significant' END
    ], lambda x: x IS NOT NULL) AS items
  FROM hy LEFT JOIN lm USING (station_id) LEFT JOIN sev USING (station_id)
)
SELECT station_id, year, list_sort(items) AS items FROM r WHERE len(items) > 0

  )
), e AS (SELECT bid, i, items[i] AS item FROM b, LATERAL (SELECT unnest(range(1, len(b.items) + 1)) AS i)),
sub(bid, items, last) AS (
  SELECT bid, [item], i FROM e
  UNION ALL
  SELECT s.bid, list_append(s.items, e.item), e.i FROM sub s JOIN e ON e.bid = s.bid AND e.i > s.last WHERE len(s.items) < 4
), n AS (SELECT count(*) AS n FROM b)
SELECT items, count(*)::DOUBLE / any_value(n.n) AS support, len(items)::INTEGER AS length
FROM sub, n GROUP BY items HAVING count(*)::DOUBLE / any_value(n.n) >= 0.10
