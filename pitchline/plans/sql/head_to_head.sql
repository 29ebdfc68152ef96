-- include: merged
SELECT least(home_club_id, away_club_id) AS club_a, greatest(home_club_id, away_club_id) AS club_b,
    count(*) AS matches,
    count(*) FILTER (WHERE (CASE WHEN home_club_id < away_club_id THEN home_goals - away_goals ELSE away_goals - home_goals END) > 0) AS a_wins,
    count(*) FILTER (WHERE (CASE WHEN home_club_id < away_club_id THEN home_goals - away_goals ELSE away_goals - home_goals END) < 0) AS b_wins,
    count(*) FILTER (WHERE home_goals = away_goals) AS draws,
    sum(CASE WHEN home_club_id < away_club_id THEN home_goals ELSE away_goals END)::BIGINT AS a_goals,
    sum(CASE WHEN home_club_id < away_club_id THEN away_goals ELSE home_goals END)::BIGINT AS b_goals,
    min(season) AS first_season, max(season) AS last_season
FROM merged WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
GROUP BY 1, 2
