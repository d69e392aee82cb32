SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts, count(*) AS n_versions
FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
      WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies))
GROUP BY user_id, movie_id
