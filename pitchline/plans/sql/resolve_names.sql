-- include: merged
SELECT source, competition, season, match_date, home_raw, away_raw, home_club_id, away_club_id,
    home_goals, away_goals, loaded_at
FROM resolved
