SELECT movie_id, genre_list FROM (
  SELECT movie_id, '[' || array_to_string(genre_list(genres), ', ') || ']' AS genre_list FROM movies)
WHERE contains(translate(genre_list, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'comedy')
