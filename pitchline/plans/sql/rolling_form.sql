-- include: merged
SELECT competition, season, club_id, match_date, opponent_id, points::INT AS points,
    sum(points) OVER w::INT AS form_points, count(*) OVER w::INT AS window_matches
FROM (SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points
      FROM sides WHERE gf IS NOT NULL AND ga IS NOT NULL)
WINDOW w AS (PARTITION BY competition, season, club_id ORDER BY match_date, opponent_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
