WITH cur AS (SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating
             FROM (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts)
                   AND movie_id IN (SELECT movie_id FROM movies)) GROUP BY 1, 2),
     g AS (SELECT movie_id, unnest(genre_set(genres)) AS genre FROM movies),
     x AS (SELECT genre, movie_id, rating FROM cur JOIN g USING (movie_id))
SELECT genre, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       stddev_samp(rating) AS stddev_rating,
       list_sort(list(rating))[CAST((count(*) + 1) // 2 AS BIGINT)] AS median_rating,
       avg(CASE WHEN rating = 5.0 THEN 1.0 ELSE 0.0 END) AS share_top
FROM x GROUP BY genre
