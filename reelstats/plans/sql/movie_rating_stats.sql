WITH c AS (SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating
           FROM (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts)
                 AND movie_id IN (SELECT movie_id FROM movies)) GROUP BY 1, 2)
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, count(DISTINCT user_id) AS n_users
FROM c GROUP BY movie_id
