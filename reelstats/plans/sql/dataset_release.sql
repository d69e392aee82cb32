WITH current_r AS (
  SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts FROM ratings
  WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies) GROUP BY user_id, movie_id),
users AS (SELECT user_id FROM current_r GROUP BY user_id HAVING count(*) >= 20),
r AS (SELECT * FROM current_r SEMI JOIN users USING (user_id)),
t AS (SELECT DISTINCT user_id, movie_id, tag, ts FROM user_tags SEMI JOIN users USING (user_id)
      WHERE regexp_matches(tag, '[^\s\p{Z}]') AND movie_id IN (SELECT movie_id FROM movies)),
m AS (SELECT * FROM movies WHERE movie_id IN (SELECT movie_id FROM r UNION ALL SELECT movie_id FROM t)),
lines AS (
  SELECT 'movies.csv' AS file, row_number() OVER (ORDER BY movie_id) + 1 AS line_no, movie_id || ',' || csv_field(title) || ','
         || csv_field(COALESCE(NULLIF(genres, ''), '(no genres listed)')) AS line FROM m
  UNION ALL SELECT 'ratings.csv', row_number() OVER (ORDER BY user_id, movie_id) + 1,
         user_id || ',' || movie_id || ',' || printf('%.1f', rating) || ',' || ts FROM r
  UNION ALL SELECT 'tags.csv', row_number() OVER (ORDER BY user_id, movie_id, ts, tag) + 1,
         user_id || ',' || movie_id || ',' || csv_field(tag) || ',' || ts FROM t)
SELECT * FROM lines
UNION ALL VALUES ('movies.csv', 1, 'movieId,title,genres'), ('ratings.csv', 1, 'userId,movieId,rating,timestamp'),
                 ('tags.csv', 1, 'userId,movieId,tag,timestamp')
