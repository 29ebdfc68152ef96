-- include: prs
WITH h AS (
    SELECT repo,
        round(CAST(epoch_us(merged_at) - epoch_us(created_at) AS DECIMAL(38, 0)) / 3600000000, 2) AS hours
    FROM prs_typed WHERE merged AND created_at IS NOT NULL
), ranked AS (
    SELECT repo, hours, row_number() OVER (PARTITION BY repo ORDER BY hours) - 1 AS pos, count(*) OVER (PARTITION BY repo) AS n
    FROM h
)
SELECT repo, any_value(n) AS requests, CAST(max(hours) FILTER (WHERE pos = n // 2) AS DOUBLE) AS median_hours
FROM ranked GROUP BY repo
