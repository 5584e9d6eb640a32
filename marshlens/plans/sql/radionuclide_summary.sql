-- Per core site: peak caesium-137 and mean excess lead-210.
SELECT CASE WHEN regexp_full_match(regexp_replace(site, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN printf('CRMS%04d', regexp_replace(site, '^\s+|\s+$', '', 'g')::BIGINT) ELSE regexp_replace(site, '^\s+|\s+$', '', 'g') END AS station_id, max(cs137_bq_kg) AS cs137_max, avg(pb210_excess_bq_kg) AS pb210_excess_mean
FROM core_increments WHERE study = 'core' GROUP BY 1
