-- include: merged
WITH cr AS (SELECT DISTINCT club_name, country, rating_date, rating FROM club_ratings),
rlk AS (
    SELECT raw_name, CASE WHEN count(DISTINCT canonical_id) = 1 THEN min(canonical_id) END AS club_id
    FROM name_aliases WHERE status = 'approved' AND source = 'ratings' AND entity_type = 'club' GROUP BY raw_name
), r AS (
    SELECT l.club_id, cr.rating_date, max(cr.rating) AS rating
    FROM cr JOIN rlk l ON l.raw_name = cr.club_name WHERE l.club_id IS NOT NULL GROUP BY ALL
), probes AS (
    SELECT DISTINCT club_id, match_date AS probe_date FROM sides WHERE season >= 2005 AND match_date IS NOT NULL
)
SELECT p.club_id, p.probe_date, r.rating_date, r.rating
FROM probes p ASOF LEFT JOIN r ON p.club_id = r.club_id AND p.probe_date >= r.rating_date
