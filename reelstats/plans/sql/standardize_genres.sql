WITH names AS (
  SELECT unnest(['Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Fantasy', 'Film-Noir',
                 'Horror', 'IMAX', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western']) AS name),
pieces AS (
  SELECT movie_id, trim(p, E' \t\r\n') AS piece, place
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS p, generate_subscripts(string_split(genres, '|'), 1) AS place FROM movies)),
named AS (
  SELECT movie_id, piece, place, name FROM pieces
  LEFT JOIN names ON lower(name) = CASE WHEN lower(piece) = 'children''s' THEN 'children' ELSE lower(piece) END
  WHERE piece NOT IN ('', '(no genres listed)')),
firsts AS (SELECT movie_id, name, CASE WHEN name IS NULL THEN piece END AS other, min(place) AS place FROM named GROUP BY ALL),
lists AS (
  SELECT movie_id, string_agg(name, '|' ORDER BY place) AS known, list(other ORDER BY place) FILTER (other IS NOT NULL) AS unknown
  FROM firsts GROUP BY movie_id)
SELECT movie_id, COALESCE(known, '(no genres listed)') AS genres, COALESCE(unknown, []) AS unknown,
       COALESCE(known, '(no genres listed)') IS DISTINCT FROM movies.genres AS changed
FROM movies LEFT JOIN lists USING (movie_id)
