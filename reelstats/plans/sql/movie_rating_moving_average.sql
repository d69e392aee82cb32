WITH c AS (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies)),
     m AS (SELECT movie_id, CAST(date_trunc('month', utc_day(ts)) AS DATE) AS month, count(*) AS n_month,
                  sum(rating) AS s FROM c GROUP BY 1, 2),
     i AS (SELECT *, year(month) * 12 + month(month) AS mi FROM m)
SELECT movie_id, month, n_month,
       sum(n_month) OVER w AS n_12m, sum(s) OVER w / sum(n_month) OVER w AS avg_12m
FROM i WINDOW w AS (PARTITION BY movie_id ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
