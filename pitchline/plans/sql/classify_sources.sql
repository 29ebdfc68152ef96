WITH reg(source, terms_status, has_adapter) AS (
    VALUES ('spine', 'cleared', true), ('primary', 'tolerated', true), ('shotmap', 'tolerated', false),
           ('fantasy', 'tolerated', false), ('ratings', 'cleared', false)
), d AS (SELECT max(run_date) AS d FROM feed_landing),
seen AS (SELECT source, count(*) AS observations FROM feed_landing, d WHERE run_date = d.d GROUP BY source),
j AS (
    SELECT coalesce(r.source, s.source) AS source,
        CASE WHEN r.terms_status IS NULL THEN 'unknown' WHEN r.terms_status = 'excluded' THEN 'excluded'
             WHEN r.has_adapter THEN 'runnable' ELSE 'skipped' END AS status,
        coalesce(s.observations, 0)::BIGINT AS observations
    FROM reg r FULL JOIN seen s ON r.source = s.source
)
SELECT *, status IN ('unknown', 'excluded') AS fails,
    bool_or(status IN ('unknown', 'excluded')) OVER () AS fail_run
FROM j
