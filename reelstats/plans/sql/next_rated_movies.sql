WITH firsts AS (
  SELECT user_id, movie_id, min(ts) AS ts FROM ratings
  WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies) GROUP BY ALL),
steps AS (
  SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY ts, movie_id) AS next_movie_id FROM firsts),
pairs AS (
  SELECT movie_id, next_movie_id, count(*) AS n_steps FROM steps WHERE next_movie_id IS NOT NULL GROUP BY ALL),
counted AS (
  SELECT *, sum(n_steps) OVER () AS total, sum(n_steps) OVER (PARTITION BY movie_id) AS leaving,
         sum(n_steps) OVER (PARTITION BY next_movie_id) AS entering
  FROM pairs)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id
         ORDER BY n_steps / entering DESC, n_steps DESC, next_movie_id) AS INTEGER) AS rank,
       next_movie_id, n_steps, CAST(n_steps AS DOUBLE) * total / (CAST(leaving AS DOUBLE) * entering) AS lift
FROM counted WHERE n_steps >= 5 QUALIFY rank <= 10
