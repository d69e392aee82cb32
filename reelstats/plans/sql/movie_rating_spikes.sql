WITH c AS (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies)),
     d AS (SELECT movie_id, utc_day(ts) AS day, count(*) AS n_ratings FROM c GROUP BY 1, 2),
     w AS (SELECT *, COALESCE(sum(n_ratings) OVER (PARTITION BY movie_id ORDER BY day
                    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING), 0) / 28.0 AS trailing_avg
           FROM d)
SELECT movie_id, day, n_ratings, trailing_avg,
       CASE WHEN trailing_avg > 0 THEN n_ratings / trailing_avg END AS ratio
FROM w WHERE n_ratings >= 5 AND (trailing_avg = 0 OR n_ratings / trailing_avg >= 5.0)
