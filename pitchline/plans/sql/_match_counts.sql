mc_observed AS (SELECT source, competition, season, count(*) AS observed FROM per_source GROUP BY ALL),
mc_spans AS (SELECT source, competition, min(season) AS lo, max(season) AS hi FROM mc_observed GROUP BY ALL),
mc_seasons AS (SELECT source, competition, unnest(range(lo, hi + 1)) AS season FROM mc_spans),
mc_expected AS (
    SELECT competition, season, sum(opponents)::BIGINT AS expected FROM (
        SELECT competition, season, club_id, count(DISTINCT opponent_id) AS opponents FROM sides GROUP BY ALL)
    GROUP BY ALL),
mc_joined AS (
    SELECT s.source, s.competition, s.season, coalesce(o.observed, 0) AS observed,
        coalesce(e.expected, 0) AS expected
    FROM mc_seasons s LEFT JOIN mc_observed o USING (source, competition, season)
    LEFT JOIN mc_expected e USING (competition, season)),
match_counts AS (
    SELECT source, competition, season, observed::BIGINT AS observed, expected FROM mc_joined
    WHERE CASE WHEN season = 2025 THEN observed > expected ELSE observed <> expected END
)
