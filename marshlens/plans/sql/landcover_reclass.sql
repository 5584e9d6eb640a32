-- Land-cover points with a fresh, brackish or saline marsh class.
SELECT lat, lon, ccap_class, CASE ccap_class WHEN 11 THEN 'Fresh' WHEN 13 THEN 'Brackish' WHEN 14 THEN 'Saline' END AS marsh_type
FROM landcover_points WHERE ccap_class IN (11, 13, 14)
