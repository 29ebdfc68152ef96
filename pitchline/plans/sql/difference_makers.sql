-- include: players
WITH pp AS (
    SELECT competition, season, club_id, person_id,
        CASE WHEN count(xg) = count(*) THEN sum(xg) END AS player_xg
    FROM resolved_players
    WHERE row_source = 'shotmap' AND person_id IS NOT NULL AND club_id IS NOT NULL GROUP BY ALL
), c AS (
    SELECT *, CASE WHEN count(player_xg) OVER w = count(*) OVER w THEN sum(player_xg) OVER w END AS club_xg
    FROM pp WINDOW w AS (PARTITION BY competition, season, club_id)
), s AS (
    SELECT *, CASE WHEN club_xg <> 0 THEN player_xg / club_xg END AS share FROM c
), r AS (
    SELECT *, row_number() OVER (PARTITION BY competition, season, club_id
                                 ORDER BY share DESC NULLS LAST, person_id ASC) AS rank FROM s
)
SELECT competition, season, club_id, person_id, player_xg, club_xg, share, rank::INT AS rank FROM r WHERE rank <= 3
