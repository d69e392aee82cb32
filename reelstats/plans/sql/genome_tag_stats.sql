WITH d AS (SELECT DISTINCT movie_id, tag_id, relevance FROM genome_scores)
SELECT t.tag_id, t.tag, count(DISTINCT d.movie_id) AS n_movies, avg(d.relevance) AS mean_relevance,
       count(DISTINCT CASE WHEN d.relevance >= 0.5 THEN d.movie_id END) AS n_strong
FROM genome_tags t LEFT JOIN d USING (tag_id) GROUP BY t.tag_id, t.tag
