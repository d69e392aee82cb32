SELECT release_year(title) AS year, count(*) AS n_movies FROM movies GROUP BY 1
