WITH d AS (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies)),
     f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS new FROM d),
     s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no FROM f)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
FROM s GROUP BY user_id, session_no
