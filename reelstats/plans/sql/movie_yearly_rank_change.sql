WITH c AS (SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies)),
     y AS (SELECT movie_id, CAST(year(utc_day(ts)) AS INTEGER) AS rating_year, count(*) AS n_ratings FROM c GROUP BY 1, 2),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY rating_year ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank FROM y)
SELECT a.movie_id, a.rating_year, a.n_ratings, a.rank, b.rank AS prev_rank, b.rank - a.rank AS rank_change
FROM r a LEFT JOIN r b ON a.movie_id = b.movie_id AND b.rating_year = a.rating_year - 1
