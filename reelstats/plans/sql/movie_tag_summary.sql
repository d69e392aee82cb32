SELECT m.movie_id, m.title, string_agg(tag, ', ' ORDER BY tag_rank) AS tags
FROM (SELECT s.movie_id, t.tag,
             row_number() OVER (PARTITION BY s.movie_id ORDER BY s.relevance DESC, t.tag, s.tag_id) AS tag_rank
      FROM genome_scores s JOIN genome_tags t USING (tag_id)) r
JOIN movies m USING (movie_id) WHERE tag_rank <= 5 GROUP BY m.movie_id, m.title
