SELECT '[' || array_to_string(genre_list(genres), ', ') || ']' AS combo,
       CAST(any_value(len(genre_list(genres))) AS INTEGER) AS n_genres, count(*) AS n_movies
FROM movies GROUP BY 1
