WITH cur AS (SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating
             FROM (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts)
                   AND movie_id IN (SELECT movie_id FROM movies)) GROUP BY 1, 2),
     um AS (SELECT user_id, avg(rating) AS m FROM cur GROUP BY 1),
     g AS (SELECT movie_id, unnest(genre_set(genres)) AS genre FROM movies)
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating, avg(rating) - any_value(m) AS affinity
FROM cur JOIN g USING (movie_id) JOIN um USING (user_id) GROUP BY user_id, genre
