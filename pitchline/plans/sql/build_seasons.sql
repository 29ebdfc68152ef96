-- include: merged
SELECT competition, season, count(DISTINCT club_id) AS clubs, count(*) // 2 AS matches,
    min(match_date) AS first_match, max(match_date) AS last_match
FROM sides GROUP BY competition, season
