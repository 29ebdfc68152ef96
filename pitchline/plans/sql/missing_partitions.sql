WITH d AS (SELECT max(run_date) AS d FROM feed_landing),
cur AS (SELECT CASE WHEN month(d) >= 7 THEN year(d) ELSE year(d) - 1 END AS cur FROM d),
scopes AS (SELECT DISTINCT split_part(partition_key, '/', 1) AS scope FROM feed_landing WHERE source = 'primary'),
seasons AS (SELECT scope, unnest(range(1993, cur + 1)) AS season, cur FROM scopes, cur),
expected AS (
    SELECT 'primary' AS source,
        scope || '/' || lpad(CAST(season % 100 AS VARCHAR), 2, '0') || lpad(CAST((season + 1) % 100 AS VARCHAR), 2, '0')
            AS partition_key,
        season::INT AS season, season = cur AS is_newest
    FROM seasons
    UNION ALL
    SELECT DISTINCT source, partition_key, NULL::INT, false FROM feed_landing WHERE source IN ('spine', 'ratings')
),
today AS (
    SELECT source, partition_key, bool_or(status IN (200, 304)) AS present, min(status) AS observed_status
    FROM feed_landing, d WHERE run_date = d.d GROUP BY ALL
)
SELECT e.source, e.partition_key, e.season, t.observed_status
FROM expected e LEFT JOIN today t USING (source, partition_key)
WHERE NOT coalesce(t.present, false) AND NOT e.is_newest
