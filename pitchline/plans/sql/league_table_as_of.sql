-- include: merged
WITH sc AS (
    SELECT competition, season, club_id, match_date, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts,
        gf - ga AS gd, gf
    FROM sides WHERE gf IS NOT NULL AND ga IS NOT NULL
), dates AS (SELECT DISTINCT competition, season, match_date AS as_of FROM sc),
clubs AS (SELECT DISTINCT competition, season, club_id FROM sc),
t AS (
    SELECT d.competition, d.season, d.as_of, c.club_id, count(*) AS played, sum(s.pts) AS points,
        sum(s.gd) AS goal_difference, sum(s.gf) AS goals_for
    FROM dates d JOIN clubs c ON c.competition = d.competition AND c.season = d.season
    JOIN sc s ON s.competition = d.competition AND s.season = d.season AND s.club_id = c.club_id
        AND s.match_date <= d.as_of
    GROUP BY ALL
)
SELECT competition, season, as_of, club_id, played, points::BIGINT AS points,
    goal_difference::BIGINT AS goal_difference, goals_for::BIGINT AS goals_for,
    rank() OVER (PARTITION BY competition, season, as_of
                 ORDER BY points DESC, goal_difference DESC, goals_for DESC)::INT AS position
FROM t
