-- Stations at or below the upper interquartile fence of accretion medians.
WITH s AS (
WITH k AS (SELECT *, regexp_replace(site_id, '^\s+|\s+$', '', 'g') AS t FROM accretion_plots)
SELECT CASE WHEN split_part(t, '-', 1) IN ('BA','TE','BS','TV','PO','ME','CS','DCPTE','BAFS','AT')
            THEN array_to_string(list_slice(string_split(t, '-'), 1, 3), '-')
            ELSE split_part(t, '-', 1) END AS station_id,
       median(fullterm_mm_yr) AS accretion_median, count(fullterm_mm_yr)::BIGINT AS accretion_n
FROM k GROUP BY 1

), q AS (
  SELECT quantile_cont(accretion_median, 0.75) + 1.5 * (quantile_cont(accretion_median, 0.75) - quantile_cont(accretion_median, 0.25)) AS fence
  FROM s
)
SELECT s.*, q.fence AS upper_fence FROM s, q WHERE s.accretion_median <= q.fence
