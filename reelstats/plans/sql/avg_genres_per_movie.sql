SELECT avg(len(genre_list(genres)))::DOUBLE AS avg_genres FROM movies
