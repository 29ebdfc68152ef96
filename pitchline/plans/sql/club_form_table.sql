-- include: merged
WITH sc AS (
    SELECT competition, season, club_id, match_date, opponent_id, gf, ga,
        CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points
    FROM sides WHERE gf IS NOT NULL AND ga IS NOT NULL
), last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY competition, season, club_id
                                     ORDER BY match_date DESC, opponent_id DESC) AS n FROM sc)
    WHERE n <= 5
), form AS (
    SELECT competition, season, club_id, count(*) AS form_matches, sum(points)::BIGINT AS form_points,
        sum(gf - ga)::BIGINT AS form_goal_difference, sum(gf)::BIGINT AS form_goals_for
    FROM last GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY competition, season
                       ORDER BY form_points DESC, form_goal_difference DESC, form_goals_for DESC)::INT AS position
FROM form
