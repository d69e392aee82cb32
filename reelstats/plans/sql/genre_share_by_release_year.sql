WITH d AS (SELECT release_year(title) AS year, genre_set(genres) AS g FROM movies WHERE release_year(title) <> 0),
     y AS (SELECT year, count(*) AS n_year FROM d GROUP BY 1)
SELECT year, genre, count(*) AS n_movies, count(*) / any_value(n_year) AS share
FROM (SELECT year, unnest(g) AS genre FROM d) JOIN y USING (year) GROUP BY year, genre
