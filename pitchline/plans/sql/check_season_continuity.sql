-- include: merged
WITH present AS (SELECT DISTINCT source, competition, season FROM per_source),
spans AS (SELECT source, competition, min(season) AS lo, max(season) AS hi FROM present GROUP BY ALL),
inner_seasons AS (
    SELECT source, competition, unnest(range(lo + 1, hi)) AS season FROM spans WHERE hi - lo >= 2
)
SELECT i.source, i.competition, i.season AS missing_season
FROM inner_seasons i ANTI JOIN present p USING (source, competition, season)
