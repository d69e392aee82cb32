SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies)
