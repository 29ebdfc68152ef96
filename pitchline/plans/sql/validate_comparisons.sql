WITH r AS (SELECT * FROM comparison_requests),
ents AS (SELECT comparison_id, grain, unnest(entity_ids) AS entity_id FROM r),
types AS (SELECT entity_id, list(DISTINCT entity_type) AS types FROM entity_registry GROUP BY entity_id),
mets AS (SELECT DISTINCT comparison_id, grain, unnest(metric_ids) AS metric_id FROM r),
grains AS (SELECT id, list(DISTINCT grain) AS grains FROM metric_registry GROUP BY id)
SELECT comparison_id, 'too_few_entities' AS problem, NULL::VARCHAR AS subject
FROM r WHERE len(list_distinct(coalesce(entity_ids, []))) < 2
UNION
SELECT comparison_id, 'no_metrics', NULL FROM r WHERE len(coalesce(metric_ids, [])) = 0
UNION
SELECT comparison_id, 'bad_range', NULL FROM r
WHERE NOT coalesce(season_from <= season_to AND season_from BETWEEN 1992 AND 2025 AND season_to BETWEEN 1992 AND 2025, false)
UNION
SELECT comparison_id, 'repeated_entity', entity_id FROM ents GROUP BY ALL HAVING count(*) > 1
UNION
SELECT e.comparison_id, 'unknown_entity', e.entity_id FROM ents e LEFT JOIN types t USING (entity_id) WHERE t.types IS NULL
UNION
SELECT e.comparison_id, 'wrong_grain_entity', e.entity_id FROM ents e JOIN types t USING (entity_id)
WHERE NOT coalesce(list_contains(t.types, CASE e.grain WHEN 'club_season' THEN 'club' WHEN 'person_season' THEN 'person' END), false)
UNION
SELECT m.comparison_id, 'unknown_metric', m.metric_id FROM mets m LEFT JOIN grains g ON g.id = m.metric_id WHERE g.grains IS NULL
UNION
SELECT m.comparison_id, 'wrong_grain_metric', m.metric_id FROM mets m JOIN grains g ON g.id = m.metric_id
WHERE NOT list_contains(g.grains, m.grain)
