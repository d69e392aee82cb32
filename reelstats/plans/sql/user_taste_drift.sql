WITH c AS (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies)),
     r AS (SELECT user_id, movie_id, CAST(year(utc_day(ts)) AS INTEGER) AS rating_year, rating FROM c),
     ym AS (SELECT user_id, rating_year, avg(rating) AS year_mean FROM r GROUP BY 1, 2),
     g AS (SELECT movie_id, unnest(genre_set(genres)) AS genre FROM movies),
     pg AS (SELECT user_id, rating_year, genre, count(*) AS n_ratings, avg(rating) AS genre_mean
            FROM r JOIN g USING (movie_id) GROUP BY 1, 2, 3),
     cur AS (SELECT user_id, rating_year, genre, n_ratings, genre_mean - year_mean AS affinity
             FROM pg JOIN ym USING (user_id, rating_year))
SELECT a.user_id, a.rating_year, a.genre, a.n_ratings, a.affinity, b.affinity AS prev_affinity,
       a.affinity - b.affinity AS change
FROM cur a LEFT JOIN cur b ON a.user_id = b.user_id AND a.genre = b.genre AND b.rating_year = a.rating_year - 1
