-- include: players, person_season
SELECT * FROM person_season
