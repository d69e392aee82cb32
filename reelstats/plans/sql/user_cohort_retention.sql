WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', utc_day(ts)) AS DATE) AS month FROM ratings
           WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies)),
     c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY 1),
     s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS n_active,
       cohort_size, count(*) / cohort_size AS retention
FROM a JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY cohort, months_since, cohort_size
