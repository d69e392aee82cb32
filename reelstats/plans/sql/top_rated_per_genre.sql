WITH cur AS (SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating
             FROM (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts)
                   AND movie_id IN (SELECT movie_id FROM movies)) GROUP BY 1, 2),
     s AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM cur GROUP BY 1 HAVING count(*) >= 20),
     g AS (SELECT movie_id, unnest(genre_set(genres)) AS genre FROM movies)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, mean_rating, n_ratings
FROM s JOIN g USING (movie_id) QUALIFY rank <= 10
