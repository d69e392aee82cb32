SELECT combo, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN (SELECT movie_id, '[' || array_to_string(genre_list(genres), ', ') || ']' AS combo
                     FROM movies WHERE len(genre_list(genres)) >= 2) m USING (movie_id)
WHERE r.rating IS NOT NULL GROUP BY combo
