SELECT count(*) AS n_movies FROM movies
WHERE contains(translate('[' || array_to_string(genre_list(genres), ', ') || ']',
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'comedy')
