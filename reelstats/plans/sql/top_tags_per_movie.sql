SELECT movie_id, CAST(tag_rank AS INTEGER) AS tag_rank, relevance, tag, tag_id FROM (
  SELECT s.movie_id, s.relevance, t.tag, s.tag_id,
         row_number() OVER (PARTITION BY s.movie_id ORDER BY s.relevance DESC, t.tag, s.tag_id) AS tag_rank
  FROM genome_scores s JOIN genome_tags t USING (tag_id))
WHERE tag_rank <= 5
