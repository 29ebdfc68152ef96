-- include: merged, players
WITH people AS (SELECT DISTINCT entity_id FROM entity_registry WHERE entity_type = 'person'),
clubs AS (SELECT DISTINCT entity_id FROM entity_registry WHERE entity_type = 'club'),
played AS (
    SELECT DISTINCT competition, season, match_date, home_club_id AS club_id FROM merged
    UNION SELECT DISTINCT competition, season, match_date, away_club_id FROM merged
)
SELECT DISTINCT 'appearance_person' AS "check",
    row_source || ':' || CAST(fixture_id AS VARCHAR) || ':' || CAST(player_ref AS VARCHAR) AS subject
FROM resolved_players r WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT entity_id FROM people)
UNION
SELECT DISTINCT 'appearance_match', row_source || ':' || CAST(fixture_id AS VARCHAR) || ':' || CAST(player_ref AS VARCHAR)
FROM resolved_players r
WHERE person_id IS NOT NULL AND club_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM played p WHERE p.competition = r.competition AND p.season = r.season AND p.club_id = r.club_id
        AND p.match_date = CAST(timezone('UTC', r.kickoff_at) AS DATE))
UNION
SELECT DISTINCT 'match_club', competition || ':' || CAST(season AS VARCHAR) || ':' || home_club_id || ':' || away_club_id
FROM merged
WHERE home_club_id NOT IN (SELECT entity_id FROM clubs) OR away_club_id NOT IN (SELECT entity_id FROM clubs)
