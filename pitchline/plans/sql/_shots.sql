shots_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY shot_id ORDER BY loaded_at DESC) AS rn FROM shot_rows)
    WHERE rn = 1
),
shot_lk AS (
    SELECT raw_name, CASE WHEN count(DISTINCT canonical_id) = 1 THEN min(canonical_id) END AS canonical_id
    FROM name_aliases WHERE status = 'approved' AND source = 'shotmap' AND entity_type = 'club'
    GROUP BY raw_name
),
shots_resolved AS (
    SELECT s.*, c.canonical_id AS club_id, o.canonical_id AS opponent_id
    FROM shots_latest s JOIN shot_lk c ON c.raw_name = s.club_name JOIN shot_lk o ON o.raw_name = s.opponent_name
    WHERE c.canonical_id IS NOT NULL AND o.canonical_id IS NOT NULL
)
