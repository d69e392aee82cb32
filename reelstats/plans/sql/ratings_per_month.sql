SELECT CAST(date_trunc('month', utc_day(ts)) AS DATE) AS month, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies))
GROUP BY 1
