-- include: players, person_season
SELECT person_id, competition, season, 'npxg_per_90' AS metric_id,
    CASE WHEN minutes <> 0 THEN round(CAST(90 * npxg / minutes AS DECIMAL(38, 12)), 2) END::DOUBLE AS value
FROM person_season
UNION ALL
SELECT person_id, competition, season, 'xa_per_90',
    CASE WHEN minutes <> 0 THEN round(CAST(90 * xa / minutes AS DECIMAL(38, 12)), 2) END::DOUBLE
FROM person_season
