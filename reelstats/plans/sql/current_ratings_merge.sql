WITH clean AS (
  SELECT DISTINCT user_id, movie_id, rating, ts, CAST(year(utc_day(ts)) AS INTEGER) AS y FROM ratings
  WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies)),
pairs AS (
  SELECT user_id, movie_id, y, count(*) AS n, arg_max(rating, (ts, rating)) AS rating FROM clean GROUP BY ALL),
steps AS (
  SELECT *, lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY y) AS before FROM pairs)
SELECT y AS batch_year, CAST(sum(n) AS BIGINT) AS n_rows, count(*) FILTER (before IS NULL) AS n_inserted,
       count(before) AS n_updated, count(*) FILTER (before <> rating) AS n_revised,
       CAST(sum(count(*) FILTER (before IS NULL)) OVER (ORDER BY y) AS BIGINT) AS n_current
FROM steps GROUP BY y
