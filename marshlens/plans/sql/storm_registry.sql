-- Storm lookup rows with a category label and basin count.
SELECT name, year, category, CASE WHEN category = 0 THEN 'Tropical Storm' ELSE 'Category ' || category END AS category_label,
       max_surge_ft, impact_radius_km, coalesce(len(basins_affected), 0)::INTEGER AS n_basins
FROM storm_tracks
