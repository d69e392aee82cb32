SELECT CAST(len(genre_list(genres)) AS INTEGER) AS n_genres, count(*) AS n_movies,
       count(*) / (SELECT count(*) FROM movies) AS share
FROM movies GROUP BY 1
