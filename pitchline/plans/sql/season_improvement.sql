-- include: merged, club_season
WITH per AS (
    SELECT club_id, season,
        CASE WHEN count(points) = count(*) THEN sum(points) END / sum(played) AS ppm
    FROM club_season GROUP BY club_id, season
), pairs AS (
    SELECT c.club_id, c.season, c.ppm, p.ppm AS previous_ppm, c.ppm - p.ppm AS delta
    FROM per c JOIN per p ON p.club_id = c.club_id AND p.season = c.season - 1
    WHERE c.ppm IS NOT NULL AND p.ppm IS NOT NULL
)
SELECT club_id, season, ppm, previous_ppm, delta,
    rank() OVER (PARTITION BY season ORDER BY delta DESC)::INT AS rank
FROM pairs
