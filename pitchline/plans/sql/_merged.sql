spine_scan AS (
    SELECT DISTINCT * FROM results_history
),
prim_scan AS (
    SELECT r.*,
        CASE WHEN CAST(substr(code, 1, 2) AS INT) >= 50 THEN 1900 ELSE 2000 END
            + CAST(substr(code, 1, 2) AS INT) AS season_n
    FROM (SELECT *, regexp_extract(source_file, '([0-9]{4})\.csv$', 1) AS code FROM season_results) r
),
prim_typed AS (
    SELECT * EXCLUDE (match_date, code, season_n), season_n AS season,
        make_date(
            CASE WHEN length(split_part(match_date, '/', 3)) = 4 THEN CAST(split_part(match_date, '/', 3) AS INT)
                 WHEN CAST(split_part(match_date, '/', 2) AS INT) >= 7 THEN season_n ELSE season_n + 1 END,
            CAST(split_part(match_date, '/', 2) AS INT), CAST(split_part(match_date, '/', 1) AS INT)) AS match_date
    FROM prim_scan
),
staged AS (
    SELECT 'spine' AS source, country || CAST(tier AS VARCHAR) AS competition, season, match_date,
        home AS home_raw, visitor AS away_raw, hgoal AS home_goals, vgoal AS away_goals,
        CAST(NULL AS TIMESTAMPTZ) AS loaded_at,
        NULL::INT AS home_ht_goals, NULL::INT AS away_ht_goals, NULL::VARCHAR AS referee,
        NULL::INT AS home_shots, NULL::INT AS away_shots, NULL::INT AS home_shots_on_target,
        NULL::INT AS away_shots_on_target, NULL::INT AS home_fouls, NULL::INT AS away_fouls,
        NULL::INT AS home_corners, NULL::INT AS away_corners, NULL::INT AS home_cards, NULL::INT AS away_cards
    FROM spine_scan
    UNION ALL
    SELECT 'primary', competition, season, match_date, home_team, away_team, home_goals, away_goals, loaded_at,
        home_ht_goals, away_ht_goals, referee, home_shots, away_shots, home_shots_on_target,
        away_shots_on_target, home_fouls, away_fouls, home_corners, away_corners, home_cards, away_cards
    FROM prim_typed
),
lk AS (
    SELECT source, entity_type, raw_name,
        CASE WHEN count(DISTINCT canonical_id) = 1 THEN min(canonical_id) END AS canonical_id,
        count(DISTINCT canonical_id) >= 2 AS ambiguous
    FROM name_aliases WHERE status = 'approved' GROUP BY source, entity_type, raw_name
),
resolved AS (
    SELECT s.*, h.canonical_id AS home_club_id, a.canonical_id AS away_club_id
    FROM staged s
    LEFT JOIN lk h ON h.source = s.source AND h.entity_type = 'club' AND h.raw_name = s.home_raw
    LEFT JOIN lk a ON a.source = s.source AND a.entity_type = 'club' AND a.raw_name = s.away_raw
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source, competition, season, home_club_id, away_club_id
            ORDER BY loaded_at DESC NULLS LAST, home_goals DESC NULLS LAST, away_goals DESC NULLS LAST,
                match_date DESC NULLS LAST, home_ht_goals DESC NULLS LAST, away_ht_goals DESC NULLS LAST,
                referee DESC NULLS LAST, home_shots DESC NULLS LAST, away_shots DESC NULLS LAST,
                home_shots_on_target DESC NULLS LAST, away_shots_on_target DESC NULLS LAST,
                home_fouls DESC NULLS LAST, away_fouls DESC NULLS LAST, home_corners DESC NULLS LAST,
                away_corners DESC NULLS LAST, home_cards DESC NULLS LAST, away_cards DESC NULLS LAST) AS rn
        FROM resolved WHERE home_club_id IS NOT NULL AND away_club_id IS NOT NULL
    ) WHERE rn = 1
),
per_source AS (
    SELECT source, competition, season, home_club_id, away_club_id, home_goals, away_goals FROM chosen
),
detail AS (
    SELECT k.competition, k.season, k.home_club_id, k.away_club_id,
        CASE WHEN p.source IS NOT NULL AND k.season >= 1993 THEN 'primary' ELSE 'spine' END AS winner,
        k.sources, p.home_goals AS p_home_goals, p.away_goals AS p_away_goals, p.match_date AS p_match_date,
        s.home_goals AS s_home_goals, s.away_goals AS s_away_goals, s.match_date AS s_match_date,
        p.home_ht_goals, p.away_ht_goals, p.referee, p.home_shots, p.away_shots, p.home_shots_on_target,
        p.away_shots_on_target, p.home_fouls, p.away_fouls, p.home_corners, p.away_corners,
        p.home_cards, p.away_cards
    FROM (SELECT competition, season, home_club_id, away_club_id, list_sort(list(DISTINCT source)) AS sources
          FROM chosen GROUP BY ALL) k
    LEFT JOIN chosen p ON p.source = 'primary' AND p.competition = k.competition AND p.season = k.season
        AND p.home_club_id = k.home_club_id AND p.away_club_id = k.away_club_id
    LEFT JOIN chosen s ON s.source = 'spine' AND s.competition = k.competition AND s.season = k.season
        AND s.home_club_id = k.home_club_id AND s.away_club_id = k.away_club_id
),
merged AS (
    SELECT competition, season, home_club_id, away_club_id,
        CASE WHEN winner = 'primary' THEN p_match_date ELSE s_match_date END AS match_date,
        CASE WHEN winner = 'primary' THEN p_home_goals ELSE s_home_goals END AS home_goals,
        CASE WHEN winner = 'primary' THEN p_away_goals ELSE s_away_goals END AS away_goals,
        winner, sources,
        CASE WHEN winner = 'primary' THEN home_ht_goals END AS home_ht_goals,
        CASE WHEN winner = 'primary' THEN away_ht_goals END AS away_ht_goals,
        CASE WHEN winner = 'primary' THEN referee END AS referee,
        CASE WHEN winner = 'primary' THEN home_shots END AS home_shots,
        CASE WHEN winner = 'primary' THEN away_shots END AS away_shots,
        CASE WHEN winner = 'primary' THEN home_shots_on_target END AS home_shots_on_target,
        CASE WHEN winner = 'primary' THEN away_shots_on_target END AS away_shots_on_target,
        CASE WHEN winner = 'primary' THEN home_fouls END AS home_fouls,
        CASE WHEN winner = 'primary' THEN away_fouls END AS away_fouls,
        CASE WHEN winner = 'primary' THEN home_corners END AS home_corners,
        CASE WHEN winner = 'primary' THEN away_corners END AS away_corners,
        CASE WHEN winner = 'primary' THEN home_cards END AS home_cards,
        CASE WHEN winner = 'primary' THEN away_cards END AS away_cards
    FROM detail
),
sides AS (
    SELECT competition, season, match_date, home_club_id AS club_id, away_club_id AS opponent_id,
        home_goals AS gf, away_goals AS ga, home_ht_goals AS ht, home_shots AS shots,
        home_shots_on_target AS shots_on_target, home_fouls AS fouls, home_corners AS corners, home_cards AS cards
    FROM merged
    UNION ALL
    SELECT competition, season, match_date, away_club_id, home_club_id, away_goals, home_goals, away_ht_goals,
        away_shots, away_shots_on_target, away_fouls, away_corners, away_cards
    FROM merged
)
