-- include: merged, club_season, shots
WITH shot_sides AS (
    SELECT competition, season, club_id, 1 AS is_for, xg,
        CASE WHEN situation = 'penalty' THEN 0.0 ELSE xg END AS npxg FROM shots_resolved
    UNION ALL
    SELECT competition, season, opponent_id, 0, xg,
        CASE WHEN situation = 'penalty' THEN 0.0 ELSE xg END FROM shots_resolved
), xg AS (
    SELECT competition, season, club_id,
        count(*) FILTER (WHERE is_for = 1) AS shots,
        CASE WHEN count(*) FILTER (WHERE is_for = 1 AND xg IS NULL) = 0
             THEN coalesce(sum(xg) FILTER (WHERE is_for = 1), 0.0) END AS xg_for,
        CASE WHEN count(*) FILTER (WHERE is_for = 1 AND npxg IS NULL) = 0
             THEN coalesce(sum(npxg) FILTER (WHERE is_for = 1), 0.0) END AS npxg_for,
        CASE WHEN count(*) FILTER (WHERE is_for = 0 AND xg IS NULL) = 0
             THEN coalesce(sum(xg) FILTER (WHERE is_for = 0), 0.0) END AS xg_against,
        CASE WHEN count(*) FILTER (WHERE is_for = 0 AND npxg IS NULL) = 0
             THEN coalesce(sum(npxg) FILTER (WHERE is_for = 0), 0.0) END AS npxg_against
    FROM shot_sides GROUP BY ALL
),
partial AS (
    SELECT DISTINCT competition, season, club_id FROM sides m
    WHERE NOT EXISTS (
        SELECT 1 FROM shots_resolved s WHERE s.match_date = m.match_date
            AND ((s.club_id = m.club_id AND s.opponent_id = m.opponent_id)
                OR (s.club_id = m.opponent_id AND s.opponent_id = m.club_id)))
), landed AS (
    SELECT partition_key, received_at,
        regexp_extract(decode(body), 'var statsData = JSON\.parse\(''(.*?)''\)', 1) AS j
    FROM feed_landing WHERE source = 'shotmap' AND status = 200 AND body IS NOT NULL
), docs AS (
    SELECT partition_key, received_at, from_json(j, '{"season":"INTEGER","teams":"MAP(VARCHAR, JSON)"}') AS doc
    FROM landed WHERE j <> ''
), teams AS (
    SELECT partition_key, received_at, doc.season AS season, unnest(map_entries(doc.teams)) AS kv FROM docs
), pages AS (
    SELECT t.season, l.canonical_id AS club_id, kv.value AS v
    FROM teams t JOIN shot_lk l ON l.raw_name = json_extract_string(kv.value, '$.title')
    WHERE l.canonical_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.season, l.canonical_id
        ORDER BY received_at DESC, partition_key DESC, kv.key DESC) = 1
), rating_lk AS (
    SELECT raw_name, min(canonical_id) AS club_id
    FROM name_aliases WHERE status = 'approved' AND source = 'ratings' AND entity_type = 'club'
    GROUP BY raw_name HAVING count(DISTINCT canonical_id) = 1
), ratings AS (
    SELECT l.club_id, r.rating_date, max(r.rating) AS rating
    FROM club_ratings r JOIN rating_lk l ON l.raw_name = r.club_name GROUP BY ALL
), closing AS (
    SELECT competition, season, club_id, max(match_date) AS last_date FROM sides GROUP BY ALL
), rated AS (
    SELECT c.competition, c.season, c.club_id, r.rating AS rating_end
    FROM closing c ASOF LEFT JOIN ratings r ON r.club_id = c.club_id AND c.last_date >= r.rating_date
    WHERE c.season >= 2005
)
SELECT c.competition, c.season, c.club_id, c.played, c.won::BIGINT AS won, c.drawn::BIGINT AS drawn,
    c.lost::BIGINT AS lost, c.goals_for::BIGINT AS goals_for, c.goals_against::BIGINT AS goals_against,
    c.points::BIGINT AS points, c.ht_goals_for::BIGINT AS ht_goals_for, c.shots::BIGINT AS shots,
    c.shots_on_target::BIGINT AS shots_on_target, c.fouls::BIGINT AS fouls, c.corners::BIGINT AS corners,
    c.cards::BIGINT AS cards,
    CASE WHEN p.club_id IS NULL THEN x.xg_for END AS xg_for, CASE WHEN p.club_id IS NULL THEN x.npxg_for END AS npxg_for,
    CASE WHEN p.club_id IS NULL THEN x.xg_against END AS xg_against,
    CASE WHEN p.club_id IS NULL THEN x.npxg_against END AS npxg_against,
    CAST(json_extract(g.v, '$.ppda') AS DOUBLE) AS ppda, CAST(json_extract(g.v, '$.deep') AS INTEGER) AS deep,
    CAST(json_extract(g.v, '$.xpts') AS DOUBLE) AS xpts, r.rating_end
FROM club_season c
LEFT JOIN partial p USING (competition, season, club_id)
LEFT JOIN xg x USING (competition, season, club_id)
LEFT JOIN pages g ON g.season = c.season AND g.club_id = c.club_id
LEFT JOIN rated r ON r.competition = c.competition AND r.season = c.season AND r.club_id = c.club_id
