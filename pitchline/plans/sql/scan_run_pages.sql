WITH runs AS (
    SELECT repo, fetched_at, page,
        unnest(CASE WHEN starts_with(trim(body), '[')
                    THEN from_json(body, '[{"id":"BIGINT","name":"VARCHAR","status":"VARCHAR","conclusion":"VARCHAR","created_at":"VARCHAR"}]')
                    ELSE from_json(body, '{"workflow_runs":[{"id":"BIGINT","name":"VARCHAR","status":"VARCHAR","conclusion":"VARCHAR","created_at":"VARCHAR"}]}').workflow_runs END) AS r
    FROM api_pages WHERE endpoint = 'actions/runs?status=failure'
), latest AS (
    SELECT repo, r.id AS run_id, arg_max(r, (fetched_at, page)) AS r FROM runs GROUP BY repo, r.id
)
SELECT repo, run_id, r.name AS name, r.status AS status, r.conclusion AS conclusion,
    CAST(r.created_at AS TIMESTAMPTZ) AS created_at
FROM latest
