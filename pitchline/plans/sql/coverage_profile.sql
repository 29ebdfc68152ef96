-- include: merged
WITH s AS (
    SELECT 'spine' AS source, competition, season, field, count(*) AS rows, count(v) AS non_null,
        max(match_date) AS last_match
    FROM (SELECT country || CAST(tier AS VARCHAR) AS competition, season, match_date, CAST(hgoal AS VARCHAR) AS hgoal, CAST(vgoal AS VARCHAR) AS vgoal
          FROM spine_scan)
    UNPIVOT INCLUDE NULLS (v FOR field IN (hgoal, vgoal))
    GROUP BY ALL
), p AS (
    SELECT 'primary' AS source, competition, season, field, count(*) AS rows, count(v) AS non_null,
        max(match_date) AS last_match
    FROM (SELECT competition, season, match_date, COLUMNS(lambda c: c IN ('home_goals', 'away_goals', 'home_ht_goals',
              'away_ht_goals', 'referee', 'home_shots', 'away_shots', 'home_shots_on_target', 'away_shots_on_target',
              'home_fouls', 'away_fouls', 'home_corners', 'away_corners', 'home_cards', 'away_cards'))::VARCHAR
          FROM prim_typed)
    UNPIVOT INCLUDE NULLS (v FOR field IN (home_goals, away_goals, home_ht_goals, away_ht_goals, referee,
        home_shots, away_shots, home_shots_on_target, away_shots_on_target, home_fouls, away_fouls,
        home_corners, away_corners, home_cards, away_cards))
    GROUP BY ALL
)
SELECT * FROM s UNION ALL SELECT * FROM p
