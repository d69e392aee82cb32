SELECT movie_id, release_year(title) AS year, release_year(title) <> 0 AS has_year FROM movies
