SELECT movie_id, CAST(generate_subscripts(genre_list(genres), 1) AS INTEGER) AS pos,
       unnest(genre_list(genres)) AS genre FROM movies
