WITH c AS (SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating
           FROM (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts)
                 AND movie_id IN (SELECT movie_id FROM movies)) GROUP BY 1, 2),
     s AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM c GROUP BY 1 HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, m.title, mean_rating, n_ratings
FROM s LEFT JOIN movies m USING (movie_id) QUALIFY rank <= 10
