-- include: prs
WITH ev AS (
    SELECT repo, CAST(regexp_extract(endpoint, '^pulls/([0-9]+)/timeline$', 1) AS BIGINT) AS number,
        unnest(from_json(body, '[{"event":"VARCHAR","created_at":"VARCHAR"}]')) AS e
    FROM pages WHERE regexp_matches(endpoint, '^pulls/[0-9]+/timeline$')
), per AS (
    SELECT repo, number,
        min(CAST(e.created_at AS TIMESTAMPTZ)) FILTER (WHERE e.event = 'head_ref_created') AS branch,
        max(CAST(e.created_at AS TIMESTAMPTZ)) FILTER (WHERE e.event = 'merged') AS merge,
        count(*) FILTER (WHERE e.event = 'review_requested') AS rr,
        count(*) FILTER (WHERE e.event = 'check_failed') AS cf,
        count(*) FILTER (WHERE e.event = 'gate_violation') AS gv
    FROM ev GROUP BY ALL
), dep AS (
    SELECT ev.repo, ev.number, min(CAST(ev.e.created_at AS TIMESTAMPTZ)) AS deploy
    FROM ev JOIN per p ON p.repo = ev.repo AND p.number = ev.number
    WHERE ev.e.event = 'deployed' AND CAST(ev.e.created_at AS TIMESTAMPTZ) >= p.merge GROUP BY ALL
), j AS (
    SELECT m.repo, m.milestone, m.created_at, p.branch, p.merge, d.deploy, p.rr, p.cf, p.gv
    FROM prs_typed m LEFT JOIN per p USING (repo, number) LEFT JOIN dep d USING (repo, number)
    WHERE m.merged
)
SELECT repo, milestone, count(*) AS requests,
    avg((epoch_us(merge) - epoch_us(branch)) / 3600000000.0) AS branch_to_merge_hours,
    avg((epoch_us(deploy) - epoch_us(merge)) / 3600000000.0) AS merge_to_deploy_hours,
    avg((epoch_us(deploy) - epoch_us(created_at)) / 3600000000.0) AS request_to_deploy_hours,
    coalesce(sum(rr), 0)::BIGINT AS re_requested_reviews, coalesce(sum(cf), 0)::BIGINT AS check_failures,
    coalesce(sum(gv), 0)::BIGINT AS gate_violations
FROM j GROUP BY ALL
