WITH approved AS (
    SELECT DISTINCT source, entity_type, raw_name, canonical_id FROM name_aliases WHERE status = 'approved'
), lk AS (
    SELECT source, raw_name, CASE WHEN count(DISTINCT canonical_id) = 1 THEN min(canonical_id) END AS person_id
    FROM approved WHERE entity_type = 'person' GROUP BY ALL
), names AS (SELECT DISTINCT row_source, fixture_id, player_name FROM player_match_rows)
SELECT 'duplicate_id' AS "check", entity_id AS subject, CAST(count(*) AS VARCHAR) AS detail
FROM entity_registry GROUP BY entity_id HAVING count(*) > 1
UNION
SELECT 'two_registries', entity_id, array_to_string(list_sort(list(DISTINCT registry_file)), ',')
FROM entity_registry GROUP BY entity_id HAVING count(DISTINCT registry_file) > 1
UNION
SELECT 'unknown_target', a.source || ':' || a.raw_name, a.canonical_id
FROM approved a WHERE a.canonical_id NOT IN (SELECT entity_id FROM entity_registry WHERE entity_id IS NOT NULL)
UNION
SELECT 'name_two_ids', source || ':' || raw_name, array_to_string(list_sort(list(DISTINCT canonical_id)), ',')
FROM approved GROUP BY source, entity_type, raw_name HAVING count(DISTINCT canonical_id) >= 2
UNION
SELECT 'collapsed_people', l.person_id, CAST(n.fixture_id AS VARCHAR)
FROM names n JOIN lk l ON l.source = n.row_source AND l.raw_name = n.player_name
WHERE l.person_id IS NOT NULL
GROUP BY n.row_source, n.fixture_id, l.person_id HAVING count(DISTINCT n.player_name) >= 2
