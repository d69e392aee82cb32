WITH f AS (
  SELECT NOT regexp_matches(title, '\(([0-9]{4})\)[^(]*$') AS no_year,
         regexp_matches(title, '\([0-9]{4}-([0-9]{4})?\)\s*$') AS open_or_ranged_year,
         regexp_matches(title, '^\s|\s$') AS title_edge_blank,
         genres IS NULL AS null_genres,
         COALESCE(genres = '(no genres listed)', false) AS no_genres_listed,
         COALESCE(suffix(genres, '|'), false) AS trailing_pipe,
         COALESCE(contains(genres, '||'), false) AS empty_piece,
         COALESCE(regexp_matches(genres, '(^|\|)\s|\s($|\|)'), false) AS piece_edge_blank,
         count(*) OVER (PARTITION BY title) > 1 AS shared_title
  FROM movies),
  t AS (SELECT count(*) AS n FROM movies)
SELECT issue, n_movies, n_movies / (SELECT n FROM t) AS share FROM (
  SELECT 'no_year' AS issue, count(*) FILTER (WHERE no_year) AS n_movies FROM f
  UNION ALL SELECT 'open_or_ranged_year', count(*) FILTER (WHERE open_or_ranged_year) FROM f
  UNION ALL SELECT 'title_edge_blank', count(*) FILTER (WHERE title_edge_blank) FROM f
  UNION ALL SELECT 'null_genres', count(*) FILTER (WHERE null_genres) FROM f
  UNION ALL SELECT 'no_genres_listed', count(*) FILTER (WHERE no_genres_listed) FROM f
  UNION ALL SELECT 'trailing_pipe', count(*) FILTER (WHERE trailing_pipe) FROM f
  UNION ALL SELECT 'empty_piece', count(*) FILTER (WHERE empty_piece) FROM f
  UNION ALL SELECT 'piece_edge_blank', count(*) FILTER (WHERE piece_edge_blank) FROM f
  UNION ALL SELECT 'shared_title', count(*) FILTER (WHERE shared_title) FROM f)
