SELECT CAST(y - y % 10 AS INTEGER) AS decade, genre, count(*) AS n_movies
FROM (SELECT release_year(title) AS y, unnest(genre_set(genres)) AS genre FROM movies) GROUP BY 1, 2
