pages AS (
    SELECT repo, endpoint, page, body, max(fetched_at) AS fetched_at FROM api_pages GROUP BY ALL
),
pr_items AS (
    SELECT repo, fetched_at, page, unnest(from_json(body, '[{"number":"BIGINT","created_at":"VARCHAR","merged_at":"VARCHAR","labels":[{"name":"VARCHAR"}],"milestone":{"title":"VARCHAR"}}]')) AS pr
    FROM pages WHERE endpoint = 'pulls?state=closed'
),
prs AS (
    SELECT repo, pr.number AS number,
        arg_max(pr, (fetched_at, page)) AS pr
    FROM pr_items GROUP BY repo, pr.number
),
prs_typed AS (
    SELECT repo, number, CAST(pr.created_at AS TIMESTAMPTZ) AS created_at, CAST(pr.merged_at AS TIMESTAMPTZ) AS merged_at,
        pr.merged_at IS NOT NULL AS merged,
        coalesce(list_transform(pr.labels, lambda x: x.name), []) AS labels, pr.milestone.title AS milestone
    FROM prs
)
