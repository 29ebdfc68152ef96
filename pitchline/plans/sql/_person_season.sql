app_rows AS (
    SELECT * FROM resolved_players WHERE person_id IS NOT NULL AND club_id IS NOT NULL
),
feed_pick AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY row_source, person_id, competition, season, club_id, kickoff_at
            ORDER BY minutes DESC NULLS LAST, goals DESC NULLS LAST, assists DESC NULLS LAST, xg DESC NULLS LAST,
                npxg DESC NULLS LAST, xa DESC NULLS LAST, xg_chain DESC NULLS LAST, xg_buildup DESC NULLS LAST,
                defensive_contribution DESC NULLS LAST, player_ref DESC) AS rn
        FROM app_rows WHERE row_source IN ('fantasy', 'shotmap'))
    WHERE rn = 1
),
apps AS (
    SELECT k.person_id, k.competition, k.season, k.club_id, k.kickoff_at,
        CASE WHEN f.person_id IS NOT NULL THEN f.minutes ELSE s.minutes END AS minutes,
        CASE WHEN f.person_id IS NOT NULL THEN f.goals ELSE s.goals END AS goals,
        CASE WHEN f.person_id IS NOT NULL THEN f.assists ELSE s.assists END AS assists,
        CASE WHEN s.person_id IS NOT NULL THEN s.xg ELSE f.xg END AS xg,
        s.npxg AS npxg,
        CASE WHEN s.person_id IS NOT NULL THEN s.xa ELSE f.xa END AS xa,
        s.xg_chain AS xg_chain, s.xg_buildup AS xg_buildup,
        f.defensive_contribution AS defensive_contribution
    FROM (SELECT DISTINCT person_id, competition, season, club_id, kickoff_at FROM app_rows) k
    LEFT JOIN feed_pick f ON f.row_source = 'fantasy' AND f.person_id = k.person_id AND f.competition = k.competition
        AND f.season = k.season AND f.club_id = k.club_id AND f.kickoff_at = k.kickoff_at
    LEFT JOIN feed_pick s ON s.row_source = 'shotmap' AND s.person_id = k.person_id AND s.competition = k.competition
        AND s.season = k.season AND s.club_id = k.club_id AND s.kickoff_at = k.kickoff_at
),
person_season AS (
    SELECT person_id, competition, season, count(*) FILTER (WHERE minutes > 0) AS appearances,
        CASE WHEN count(minutes) = count(*) THEN sum(minutes) END::BIGINT AS minutes,
        CASE WHEN count(goals) = count(*) THEN sum(goals) END::BIGINT AS goals,
        CASE WHEN count(assists) = count(*) THEN sum(assists) END::BIGINT AS assists,
        CASE WHEN count(xg) = count(*) THEN sum(xg) END::DOUBLE AS xg,
        CASE WHEN count(npxg) = count(*) THEN sum(npxg) END::DOUBLE AS npxg,
        CASE WHEN count(xa) = count(*) THEN sum(xa) END::DOUBLE AS xa,
        CASE WHEN count(xg_chain) = count(*) THEN sum(xg_chain) END::DOUBLE AS xg_chain,
        CASE WHEN count(xg_buildup) = count(*) THEN sum(xg_buildup) END::DOUBLE AS xg_buildup,
        CASE WHEN count(defensive_contribution) = count(*) THEN sum(defensive_contribution) END::BIGINT
            AS defensive_contribution
    FROM apps GROUP BY ALL
)
