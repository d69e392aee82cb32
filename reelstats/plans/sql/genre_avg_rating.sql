SELECT genre, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN (SELECT movie_id, unnest(genre_list(genres)) AS genre FROM movies) m USING (movie_id)
WHERE r.rating IS NOT NULL GROUP BY genre
