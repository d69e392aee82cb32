WITH v AS (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies)),
     cur AS (SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating FROM v GROUP BY 1, 2),
     g AS (SELECT movie_id, unnest(genre_set(genres)) AS genre FROM movies),
     span AS (SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts FROM v GROUP BY 1),
     ng AS (SELECT user_id, count(DISTINCT genre) AS n_genres FROM cur JOIN g USING (movie_id) GROUP BY 1)
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       avg(CASE WHEN rating = 5.0 THEN 1.0 ELSE 0.0 END) AS share_top,
       any_value(first_ts) AS first_ts, any_value(last_ts) AS last_ts, any_value(n_genres) AS n_genres
FROM cur JOIN span USING (user_id) JOIN ng USING (user_id) GROUP BY user_id
