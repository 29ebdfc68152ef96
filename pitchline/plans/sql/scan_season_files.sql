-- include: merged
SELECT source_file, competition, season, match_date, home_team, away_team, home_goals, away_goals,
    home_ht_goals, away_ht_goals, referee, home_shots, away_shots, home_shots_on_target, away_shots_on_target,
    home_fouls, away_fouls, home_corners, away_corners, home_cards, away_cards, loaded_at
FROM prim_typed
