WITH c AS (SELECT user_id, movie_id FROM ratings WHERE valid_row(rating, ts)
           AND movie_id IN (SELECT movie_id FROM movies) GROUP BY 1, 2),
     n AS (SELECT movie_id, count(*) AS n_ratings FROM c GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, m.title, n_ratings
FROM n LEFT JOIN movies m USING (movie_id) QUALIFY rank <= 10
