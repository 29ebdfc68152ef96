-- include: merged, match_counts
SELECT source, competition, season, observed, expected, reason IS NOT NULL AS known, reason FROM (
    SELECT source, competition, season, observed, expected,
        CASE WHEN source = 'spine' AND season = 2022 AND observed = 0 THEN 'source lacks season'
             WHEN right(competition, 1) IN ('3', '4') AND season = 2019 THEN 'curtailed season' END AS reason
    FROM match_counts)
