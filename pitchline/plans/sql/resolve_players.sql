-- include: players
SELECT row_source, fixture_id, player_ref, competition, season, kickoff_at, person_id, club_id, opponent_id
FROM resolved_players
