WITH p AS (
    SELECT DISTINCT source, entity_type, raw_name, canonical_id, status FROM name_aliases WHERE evidence IS NOT NULL
), known AS (SELECT DISTINCT entity_id, entity_type FROM entity_registry)
SELECT p.source, p.entity_type, p.raw_name, p.canonical_id, p.status,
    p.status = 'approved' AND k.entity_id IS NOT NULL AS accepted,
    CASE WHEN p.status <> 'approved' THEN 'not_approved' WHEN k.entity_id IS NULL THEN 'unknown_id' END AS reason
FROM p LEFT JOIN known k ON k.entity_id = p.canonical_id AND k.entity_type = p.entity_type
