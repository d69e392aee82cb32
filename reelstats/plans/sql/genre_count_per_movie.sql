SELECT movie_id, CAST(len(genre_list(genres)) AS INTEGER) AS n_genres FROM movies
