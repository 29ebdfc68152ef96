-- include: prs
WITH runs AS (
    SELECT repo, fetched_at, page,
        unnest(CASE WHEN starts_with(trim(body), '[') THEN from_json(body, '[{"id":"BIGINT","name":"VARCHAR"}]')
                    ELSE from_json(body, '{"workflow_runs":[{"id":"BIGINT","name":"VARCHAR"}]}').workflow_runs END) AS r
    FROM pages WHERE endpoint = 'actions/runs?status=failure'
), latest AS (
    SELECT repo, r.id AS run_id, arg_max(r.name, (fetched_at, page)) AS name FROM runs GROUP BY repo, r.id
)
SELECT repo, coalesce(name, 'unknown') AS name, count(DISTINCT run_id) AS runs FROM latest GROUP BY ALL
