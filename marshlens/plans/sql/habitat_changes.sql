-- Habitat changes between adjacent mapped years and the last mapped type.
SELECT CASE WHEN regexp_full_match(regexp_replace(site, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN printf('CRMS%04d', regexp_replace(site, '^\s+|\s+$', '', 'g')::BIGINT) ELSE regexp_replace(site, '^\s+|\s+$', '', 'g') END AS station_id, (CASE WHEN y1956 IS NOT NULL AND y1968 IS NOT NULL AND y1956 <> y1968 THEN 1 ELSE 0 END + CASE WHEN y1968 IS NOT NULL AND y1978 IS NOT NULL AND y1968 <> y1978 THEN 1 ELSE 0 END + CASE WHEN y1978 IS NOT NULL AND y1988 IS NOT NULL AND y1978 <> y1988 THEN 1 ELSE 0 END + CASE WHEN y1988 IS NOT NULL AND y1997 IS NOT NULL AND y1988 <> y1997 THEN 1 ELSE 0 END + CASE WHEN y1997 IS NOT NULL AND y2001 IS NOT NULL AND y1997 <> y2001 THEN 1 ELSE 0 END + CASE WHEN y2001 IS NOT NULL AND y2007 IS NOT NULL AND y2001 <> y2007 THEN 1 ELSE 0 END + CASE WHEN y2007 IS NOT NULL AND y2014 IS NOT NULL AND y2007 <> y2014 THEN 1 ELSE 0 END)::INTEGER AS n_changes,
       CASE y2014 WHEN 1 THEN 'Fresh' WHEN 2 THEN 'Intermediate' WHEN 3 THEN 'Brackish' WHEN 4 THEN 'Saline' END AS marsh_type_2014
FROM habitat_history
