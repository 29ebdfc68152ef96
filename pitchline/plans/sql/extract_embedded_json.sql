WITH p AS (
    SELECT partition_key, run_date, received_at,
        regexp_extract(decode(body), 'var statsData = JSON\.parse\(''(.*?)''\)', 1) AS j
    FROM feed_landing WHERE source = 'shotmap' AND status = 200 AND body IS NOT NULL
), d AS (
    SELECT partition_key, run_date, received_at,
        from_json(j, '{"season":"INTEGER","teams":"MAP(VARCHAR, JSON)"}') AS doc
    FROM p WHERE j <> ''
), t AS (
    SELECT partition_key, run_date, received_at, doc.season AS season, unnest(map_entries(doc.teams)) AS kv FROM d
)
SELECT partition_key, run_date, received_at, season, kv.key AS team_key,
    json_extract_string(kv.value, '$.title') AS team_name,
    CAST(json_extract(kv.value, '$.xG') AS DOUBLE) AS xg, CAST(json_extract(kv.value, '$.npxG') AS DOUBLE) AS npxg,
    CAST(json_extract(kv.value, '$.xGA') AS DOUBLE) AS xga, CAST(json_extract(kv.value, '$.ppda') AS DOUBLE) AS ppda,
    CAST(json_extract(kv.value, '$.deep') AS INTEGER) AS deep, CAST(json_extract(kv.value, '$.xpts') AS DOUBLE) AS xpts
FROM t
