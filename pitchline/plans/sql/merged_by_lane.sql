-- include: prs
SELECT repo, CASE WHEN list_contains(labels, 'data') THEN 'data' ELSE 'code' END AS lane, count(*) AS merged
FROM prs_typed WHERE merged GROUP BY ALL
