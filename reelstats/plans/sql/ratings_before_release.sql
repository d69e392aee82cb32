WITH c AS (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies))
SELECT c.user_id, c.movie_id, c.rating, c.ts, release_year(m.title) AS release_year,
       CAST(release_year(m.title) - year(utc_day(c.ts)) AS INTEGER) AS years_early
FROM c JOIN movies m USING (movie_id)
WHERE release_year(m.title) <> 0 AND year(utc_day(c.ts)) < release_year(m.title)
