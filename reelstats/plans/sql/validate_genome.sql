WITH x AS (SELECT *, count(DISTINCT relevance) OVER (PARTITION BY movie_id, tag_id) AS n_values,
                  row_number() OVER (PARTITION BY movie_id, tag_id, relevance) AS copy_no
           FROM genome_scores)
SELECT movie_id, tag_id, relevance, reason FROM (
  SELECT movie_id, tag_id, relevance,
    CASE WHEN tag_id NOT IN (SELECT tag_id FROM genome_tags) THEN 'unknown_tag'
         WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
         WHEN NOT (relevance >= 0 AND relevance <= 1) THEN 'relevance_out_of_range'
         WHEN n_values > 1 THEN 'conflict'
         WHEN copy_no > 1 THEN 'repeat' END AS reason
  FROM x) WHERE reason IS NOT NULL
