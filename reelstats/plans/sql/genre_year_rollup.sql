WITH g AS (SELECT movie_id, release_year(title) AS year, unnest(genre_set(genres)) AS genre FROM movies)
SELECT genre, year, 0 AS level, count(DISTINCT movie_id) AS n_movies FROM g GROUP BY genre, year
UNION ALL SELECT genre, NULL, 1, count(DISTINCT movie_id) FROM g GROUP BY genre
UNION ALL SELECT NULL, NULL, 2, count(*) FROM movies
