WITH cols(col) AS (
    VALUES ('played'), ('won'), ('drawn'), ('lost'), ('goals_for'), ('goals_against'), ('points'),
           ('ht_goals_for'), ('shots'), ('shots_on_target'), ('fouls'), ('corners'), ('cards')
), club AS (SELECT * FROM metric_registry WHERE grain = 'club_season')
SELECT 'column_without_entry' AS "check", col AS subject FROM cols WHERE col NOT IN (SELECT id FROM club WHERE id IS NOT NULL)
UNION SELECT 'entry_without_column', id FROM club WHERE kind = 'observed' AND id NOT IN (SELECT col FROM cols)
UNION SELECT 'bad_kind', id FROM metric_registry WHERE NOT coalesce(kind IN ('observed', 'constructed'), false)
UNION SELECT 'ratio_observed', id FROM metric_registry WHERE unit IN ('ratio', 'per_90') AND kind = 'observed'
UNION SELECT 'bad_available_from', id FROM metric_registry
    WHERE NOT coalesce(regexp_full_match(available_from, '[0-9]{4}-[0-9]{2}')
        AND (CAST(substr(available_from, 1, 4) AS INT) + 1) % 100 = CAST(substr(available_from, 6, 2) AS INT), false)
UNION SELECT 'no_definition', id FROM metric_registry WHERE definition_url IS NULL
