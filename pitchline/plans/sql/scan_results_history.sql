SELECT country || CAST(tier AS VARCHAR) AS competition, match_date, season, home, visitor, hgoal, vgoal,
    division, tier,
    CASE WHEN hgoal IS NULL OR vgoal IS NULL OR ft IS NULL THEN NULL
         ELSE ft = CAST(hgoal AS VARCHAR) || '-' || CAST(vgoal AS VARCHAR) END AS ft_ok
FROM (SELECT DISTINCT * FROM results_history)
