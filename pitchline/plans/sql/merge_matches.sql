-- include: merged
SELECT competition, season, home_club_id, away_club_id, match_date, home_goals, away_goals, winner, sources
FROM merged
