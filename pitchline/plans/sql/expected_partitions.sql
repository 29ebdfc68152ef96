WITH d AS (SELECT max(run_date) AS d FROM feed_landing),
cur AS (SELECT CASE WHEN month(d) >= 7 THEN year(d) ELSE year(d) - 1 END AS cur FROM d),
scopes AS (SELECT DISTINCT split_part(partition_key, '/', 1) AS scope FROM feed_landing WHERE source = 'primary'),
s AS (SELECT scope, unnest(range(1993, cur + 1)) AS season, cur FROM scopes, cur)
SELECT scope, season::INT AS season,
    lpad(CAST(season % 100 AS VARCHAR), 2, '0') || lpad(CAST((season + 1) % 100 AS VARCHAR), 2, '0') AS code,
    scope || '/' || lpad(CAST(season % 100 AS VARCHAR), 2, '0') || lpad(CAST((season + 1) % 100 AS VARCHAR), 2, '0')
        AS partition_key,
    season = cur AS is_newest
FROM s
