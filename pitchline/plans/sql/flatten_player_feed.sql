WITH d AS (
    SELECT partition_key, run_date, received_at,
        from_json(decode(body), '{"events":[{"id":"BIGINT","finished":"BOOLEAN"}],"teams":[{"id":"BIGINT","name":"VARCHAR"}],"elements":[{"id":"BIGINT","web_name":"VARCHAR","team":"BIGINT","minutes":"INTEGER","expected_goals":"VARCHAR"}]}') AS doc
    FROM feed_landing WHERE source = 'fantasy' AND status = 200 AND body IS NOT NULL
), e AS (
    SELECT partition_key, run_date, received_at, doc.teams AS teams,
        len(list_filter(coalesce(doc.events, []), lambda x: coalesce(x.finished, false)))::INT AS finished_gameweeks,
        unnest(doc.elements) AS el
    FROM d
)
SELECT partition_key, run_date, received_at, el.id AS element_id, el.web_name AS web_name, el.team AS team_id,
    list_filter(coalesce(teams, []), lambda t: t.id = el.team)[1].name AS team_name,
    el.minutes AS minutes, TRY_CAST(el.expected_goals AS DOUBLE) AS expected_goals, finished_gameweeks
FROM e
