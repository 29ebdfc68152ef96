-- include: merged
SELECT club_id, count(*) AS matches, min(season) AS first_season, max(season) AS last_season,
    min(CAST(right(competition, 1) AS INT)) AS best_tier
FROM sides GROUP BY club_id
HAVING bool_or(CAST(right(competition, 1) AS INT) = 1 AND season >= 1992)
