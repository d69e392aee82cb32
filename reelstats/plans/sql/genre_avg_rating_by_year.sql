WITH c AS (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies)),
     g AS (SELECT movie_id, unnest(genre_set(genres)) AS genre FROM movies)
SELECT genre, CAST(year(utc_day(ts)) AS INTEGER) AS rating_year, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM c JOIN g USING (movie_id) GROUP BY 1, 2
