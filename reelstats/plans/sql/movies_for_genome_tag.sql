SELECT s.movie_id, s.tag_id, max(s.relevance) AS relevance, any_value(m.title) AS title
FROM genome_scores s JOIN genome_tags t USING (tag_id) LEFT JOIN movies m USING (movie_id)
WHERE lower(trim(t.tag)) = 'bleak' AND s.relevance >= 0.5
GROUP BY s.movie_id, s.tag_id
