WITH known AS (
  SELECT movie_id, tag_id, max(relevance) AS relevance FROM genome_scores
  WHERE relevance BETWEEN 0 AND 1 AND movie_id IN (SELECT movie_id FROM movies) AND tag_id IN (SELECT tag_id FROM genome_tags)
  GROUP BY ALL),
genres AS (SELECT DISTINCT unnest(genre_set(genres)) AS genre FROM movies),
means AS (
  SELECT genre, tag_id, avg(relevance) FILTER (list_contains(genre_set(genres), genre)) AS mean_in,
         avg(relevance) FILTER (NOT list_contains(genre_set(genres), genre)) AS mean_out
  FROM known JOIN movies USING (movie_id), genres GROUP BY ALL)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY round(mean_in - mean_out, 13) DESC, tag, tag_id) AS INTEGER) AS rank,
       tag_id, tag, mean_in, mean_out
FROM means JOIN genome_tags USING (tag_id) WHERE mean_in IS NOT NULL AND mean_out IS NOT NULL QUALIFY rank <= 10
