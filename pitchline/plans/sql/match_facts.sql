-- include: merged
SELECT competition, season, home_club_id, away_club_id, match_date, home_goals, away_goals,
    home_ht_goals, away_ht_goals, referee, home_shots, away_shots, home_shots_on_target, away_shots_on_target,
    home_fouls, away_fouls, home_corners, away_corners, home_cards, away_cards, winner, sources
FROM merged
