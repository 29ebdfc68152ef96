-- include: merged, club_season
SELECT competition, season, club_id, played, won::BIGINT AS won, drawn::BIGINT AS drawn, lost::BIGINT AS lost,
    goals_for::BIGINT AS goals_for, goals_against::BIGINT AS goals_against, points::BIGINT AS points,
    ht_goals_for::BIGINT AS ht_goals_for, shots::BIGINT AS shots, shots_on_target::BIGINT AS shots_on_target,
    fouls::BIGINT AS fouls, corners::BIGINT AS corners, cards::BIGINT AS cards
FROM club_season
