club_season AS (
    SELECT competition, season, club_id, count(*) AS played,
        CASE WHEN bool_and(gf IS NOT NULL AND ga IS NOT NULL) THEN sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) END AS won,
        CASE WHEN bool_and(gf IS NOT NULL AND ga IS NOT NULL) THEN sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) END AS drawn,
        CASE WHEN bool_and(gf IS NOT NULL AND ga IS NOT NULL) THEN sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) END AS lost,
        CASE WHEN bool_and(gf IS NOT NULL AND ga IS NOT NULL) THEN sum(gf) END AS goals_for,
        CASE WHEN bool_and(gf IS NOT NULL AND ga IS NOT NULL) THEN sum(ga) END AS goals_against,
        CASE WHEN bool_and(gf IS NOT NULL AND ga IS NOT NULL)
             THEN sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) END AS points,
        CASE WHEN count(ht) = count(*) THEN sum(ht) END AS ht_goals_for,
        CASE WHEN count(shots) = count(*) THEN sum(shots) END AS shots,
        CASE WHEN count(shots_on_target) = count(*) THEN sum(shots_on_target) END AS shots_on_target,
        CASE WHEN count(fouls) = count(*) THEN sum(fouls) END AS fouls,
        CASE WHEN count(corners) = count(*) THEN sum(corners) END AS corners,
        CASE WHEN count(cards) = count(*) THEN sum(cards) END AS cards
    FROM sides GROUP BY competition, season, club_id
)
