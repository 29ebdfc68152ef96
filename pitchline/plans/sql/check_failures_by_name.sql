-- include: prs
WITH ev AS (
    SELECT repo, CAST(regexp_extract(endpoint, '^pulls/([0-9]+)/timeline$', 1) AS BIGINT) AS number,
        unnest(from_json(body, '[{"event":"VARCHAR","check_name":"VARCHAR"}]')) AS e
    FROM pages WHERE regexp_matches(endpoint, '^pulls/[0-9]+/timeline$')
)
SELECT repo, e.check_name AS check_name, count(*) AS failures, count(DISTINCT number) AS requests
FROM ev WHERE e.event = 'check_failed' GROUP BY ALL
