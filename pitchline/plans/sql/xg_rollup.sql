-- include: shots
WITH sides AS (
    SELECT competition, season, club_id, 1 AS is_for, xg,
        CASE WHEN situation = 'penalty' THEN 0.0 ELSE xg END AS npxg FROM shots_resolved
    UNION ALL
    SELECT competition, season, opponent_id, 0, xg,
        CASE WHEN situation = 'penalty' THEN 0.0 ELSE xg END FROM shots_resolved
), g AS (
    SELECT competition, season, club_id,
        count(*) FILTER (WHERE is_for = 1) AS shots,
        CASE WHEN count(*) FILTER (WHERE is_for = 1 AND xg IS NULL) = 0
             THEN coalesce(sum(xg) FILTER (WHERE is_for = 1), 0.0) END AS xg_for,
        CASE WHEN count(*) FILTER (WHERE is_for = 1 AND npxg IS NULL) = 0
             THEN coalesce(sum(npxg) FILTER (WHERE is_for = 1), 0.0) END AS npxg_for,
        CASE WHEN count(*) FILTER (WHERE is_for = 0 AND xg IS NULL) = 0
             THEN coalesce(sum(xg) FILTER (WHERE is_for = 0), 0.0) END AS xg_against,
        CASE WHEN count(*) FILTER (WHERE is_for = 0 AND npxg IS NULL) = 0
             THEN coalesce(sum(npxg) FILTER (WHERE is_for = 0), 0.0) END AS npxg_against
    FROM sides GROUP BY ALL
)
SELECT *, npxg_for - npxg_against AS npxgd FROM g
