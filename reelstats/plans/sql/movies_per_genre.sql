SELECT genre, count(*) AS n_movies FROM (SELECT unnest(genre_list(genres)) AS genre FROM movies) GROUP BY genre
