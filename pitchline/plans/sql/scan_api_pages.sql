WITH items AS (
    SELECT repo, fetched_at, page, unnest(from_json(body, '[{"number":"BIGINT","state":"VARCHAR","created_at":"VARCHAR","merged_at":"VARCHAR","labels":[{"name":"VARCHAR"}],"user":{"login":"VARCHAR"},"head":{"ref":"VARCHAR"},"milestone":{"title":"VARCHAR"}}]')) AS pr
    FROM api_pages WHERE endpoint = 'pulls?state=closed'
), latest AS (
    SELECT repo, pr.number AS number, arg_max(pr, (fetched_at, page)) AS pr FROM items GROUP BY repo, pr.number
)
SELECT repo, number, pr.state AS state, CAST(pr.created_at AS TIMESTAMPTZ) AS created_at,
    CAST(pr.merged_at AS TIMESTAMPTZ) AS merged_at, pr.merged_at IS NOT NULL AS merged,
    coalesce(list_transform(pr.labels, lambda x: x.name), []) AS labels, pr."user".login AS author_login,
    pr.head.ref AS head_ref, pr.milestone.title AS milestone
FROM latest
