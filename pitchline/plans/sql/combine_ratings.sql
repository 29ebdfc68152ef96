SELECT club_name, country, rating_date, rating,
    min(rating) OVER (PARTITION BY club_name, rating_date) <> max(rating) OVER (PARTITION BY club_name, rating_date)
        AS conflict
FROM (SELECT DISTINCT club_name, country, rating_date, rating FROM club_ratings)
