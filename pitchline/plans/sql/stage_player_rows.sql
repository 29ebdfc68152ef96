SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_source, fixture_id, player_ref
                                 ORDER BY loaded_at DESC, minutes DESC NULLS LAST) AS rn
    FROM player_match_rows)
WHERE rn = 1
