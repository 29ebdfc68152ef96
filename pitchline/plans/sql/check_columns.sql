-- include: merged
SELECT 'merge_matches' AS table_name, 'match_date' AS columns, 'not_null' AS test,
    count(*) FILTER (WHERE match_date IS NULL) AS failing_rows FROM merged
UNION ALL SELECT 'merge_matches', 'home_goals', 'not_null', count(*) FILTER (WHERE home_goals IS NULL) FROM merged
UNION ALL SELECT 'merge_matches', 'away_goals', 'not_null', count(*) FILTER (WHERE away_goals IS NULL) FROM merged
UNION ALL SELECT 'merge_matches', 'winner', 'accepted',
    count(*) FILTER (WHERE winner IS NULL OR winner NOT IN ('spine', 'primary')) FROM merged
UNION ALL SELECT 'scan_season_files', 'competition,season,home_team,away_team', 'unique',
    coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT
    FROM (SELECT count(*) AS n FROM prim_typed GROUP BY competition, season, home_team, away_team)
UNION ALL SELECT 'season_results', 'result_code', 'accepted',
    count(*) FILTER (WHERE result_code IS NOT NULL AND result_code NOT IN ('H', 'D', 'A')) FROM season_results
