staged_players AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY row_source, fixture_id, player_ref
                                     ORDER BY loaded_at DESC, minutes DESC NULLS LAST) AS rn
        FROM player_match_rows)
    WHERE rn = 1
),
plk AS (
    SELECT source, entity_type, raw_name,
        CASE WHEN count(DISTINCT canonical_id) = 1 THEN min(canonical_id) END AS canonical_id
    FROM name_aliases WHERE status = 'approved' GROUP BY ALL
),
resolved_players AS (
    SELECT s.*, p.canonical_id AS person_id, c.canonical_id AS club_id, o.canonical_id AS opponent_id
    FROM staged_players s
    LEFT JOIN plk p ON p.source = s.row_source AND p.entity_type = 'person' AND p.raw_name = s.player_name
    LEFT JOIN plk c ON c.source = s.row_source AND c.entity_type = 'club' AND c.raw_name = s.club_name
    LEFT JOIN plk o ON o.source = s.row_source AND o.entity_type = 'club' AND o.raw_name = s.opponent_name
)
