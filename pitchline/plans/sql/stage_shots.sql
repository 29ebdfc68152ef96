SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shot_id ORDER BY loaded_at DESC) AS rn FROM shot_rows)
WHERE rn = 1
