SELECT user_id, movie_id, rating, ts,
  CASE WHEN rating IS NULL THEN 'null_rating'
       WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'rating_off_grid'
       WHEN ts IS NULL THEN 'null_ts'
       WHEN ts < 788918400 OR ts >= 1483228800 THEN 'ts_out_of_range'
       WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS reason
FROM ratings WHERE reason IS NOT NULL
