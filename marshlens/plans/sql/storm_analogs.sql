-- Up to three historical storms within one category of each scenario.
SELECT scenario, rn::INTEGER AS rank, name, year, category FROM (
  SELECT sc.scenario, s.name, s.year, s.category, row_number() OVER (PARTITION BY sc.scenario ORDER BY s.year, s.name) AS rn
  FROM storm_tracks s, (VALUES ('Tropical Storm', 0.0, 3.0, 8.0, 150), ('Category 1-2', 1.5, 8.0, 14.0, 200),
          ('Category 3', 3.0, 12.0, 20.0, 280), ('Category 4-5', 4.5, 15.0, 28.0, 350)) AS sc(scenario, category, lo, hi, radius) WHERE abs(s.category - sc.category) <= 1
) WHERE rn <= 3
