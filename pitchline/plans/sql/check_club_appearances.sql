-- include: merged
SELECT competition, season, club_id, matches, expected FROM (
    SELECT competition, season, club_id, count(*) AS matches, 2 * count(DISTINCT opponent_id) AS expected
    FROM sides GROUP BY ALL)
WHERE CASE WHEN season = 2025 THEN matches > expected ELSE matches <> expected END
