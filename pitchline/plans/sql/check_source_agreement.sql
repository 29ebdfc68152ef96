-- include: merged
SELECT s.competition, s.season, s.home_club_id, s.away_club_id,
    s.home_goals AS spine_home_goals, s.away_goals AS spine_away_goals,
    p.home_goals AS primary_home_goals, p.away_goals AS primary_away_goals
FROM per_source s JOIN per_source p
  ON s.source = 'spine' AND p.source = 'primary' AND s.competition = p.competition AND s.season = p.season
 AND s.home_club_id = p.home_club_id AND s.away_club_id = p.away_club_id
WHERE s.home_goals IS DISTINCT FROM p.home_goals OR s.away_goals IS DISTINCT FROM p.away_goals
