-- include: merged, club_season
WITH obs AS (
    SELECT competition, season, club_id, bool_and(gf IS NOT NULL AND ga IS NOT NULL) AS goals_ok,
        bool_and(ht IS NOT NULL) AS ht_ok, bool_and(shots IS NOT NULL) AS shots_ok,
        bool_and(shots_on_target IS NOT NULL) AS sot_ok, bool_and(fouls IS NOT NULL) AS fouls_ok,
        bool_and(corners IS NOT NULL) AS corners_ok, bool_and(cards IS NOT NULL) AS cards_ok
    FROM sides GROUP BY ALL
), j AS (SELECT * FROM club_season JOIN obs USING (competition, season, club_id)),
long AS (
    SELECT competition, season, club_id, 'won' AS metric, won IS NOT NULL AS has, goals_ok AS ok FROM j
    UNION ALL SELECT competition, season, club_id, 'drawn', drawn IS NOT NULL, goals_ok FROM j
    UNION ALL SELECT competition, season, club_id, 'lost', lost IS NOT NULL, goals_ok FROM j
    UNION ALL SELECT competition, season, club_id, 'goals_for', goals_for IS NOT NULL, goals_ok FROM j
    UNION ALL SELECT competition, season, club_id, 'goals_against', goals_against IS NOT NULL, goals_ok FROM j
    UNION ALL SELECT competition, season, club_id, 'points', points IS NOT NULL, goals_ok FROM j
    UNION ALL SELECT competition, season, club_id, 'ht_goals_for', ht_goals_for IS NOT NULL, ht_ok FROM j
    UNION ALL SELECT competition, season, club_id, 'shots', shots IS NOT NULL, shots_ok FROM j
    UNION ALL SELECT competition, season, club_id, 'shots_on_target', shots_on_target IS NOT NULL, sot_ok FROM j
    UNION ALL SELECT competition, season, club_id, 'fouls', fouls IS NOT NULL, fouls_ok FROM j
    UNION ALL SELECT competition, season, club_id, 'corners', corners IS NOT NULL, corners_ok FROM j
    UNION ALL SELECT competition, season, club_id, 'cards', cards IS NOT NULL, cards_ok FROM j
)
SELECT competition, season, club_id, metric FROM long WHERE has AND NOT ok
