WITH g AS (SELECT movie_id, unnest(genre_set(genres)) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre GROUP BY 1, 2
