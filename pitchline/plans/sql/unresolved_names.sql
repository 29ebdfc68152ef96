WITH occ AS (
    SELECT 'spine' AS source, 'club' AS entity_type, home AS raw_name FROM results_history
    UNION ALL SELECT 'spine', 'club', visitor FROM results_history
    UNION ALL SELECT 'primary', 'club', home_team FROM season_results
    UNION ALL SELECT 'primary', 'club', away_team FROM season_results
    UNION ALL SELECT row_source, 'club', club_name FROM player_match_rows
    UNION ALL SELECT row_source, 'club', opponent_name FROM player_match_rows
    UNION ALL SELECT 'shotmap', 'club', club_name FROM shot_rows
    UNION ALL SELECT 'shotmap', 'club', opponent_name FROM shot_rows
    UNION ALL SELECT 'ratings', 'club', club_name FROM club_ratings
    UNION ALL SELECT row_source, 'person', player_name FROM player_match_rows
    UNION ALL SELECT 'shotmap', 'person', player_name FROM shot_rows
), counts AS (
    SELECT source, entity_type, raw_name, count(*) AS rows FROM occ WHERE raw_name IS NOT NULL GROUP BY ALL
), lk AS (
    SELECT source, entity_type, raw_name, count(DISTINCT canonical_id) AS ids
    FROM name_aliases WHERE status = 'approved' GROUP BY ALL
)
SELECT c.source, c.entity_type, c.raw_name, c.rows, coalesce(l.ids >= 2, false) AS ambiguous
FROM counts c LEFT JOIN lk l USING (source, entity_type, raw_name)
WHERE l.ids IS NULL OR l.ids <> 1
