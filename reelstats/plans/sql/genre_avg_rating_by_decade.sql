WITH c AS (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies)),
     g AS (SELECT movie_id, release_year(title) - release_year(title) % 10 AS decade,
                  unnest(genre_set(genres)) AS genre FROM movies)
SELECT genre, CAST(decade AS INTEGER) AS decade, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(DISTINCT movie_id) AS n_movies
FROM c JOIN g USING (movie_id) GROUP BY 1, 2
