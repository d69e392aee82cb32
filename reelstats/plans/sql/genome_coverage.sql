WITH p AS (SELECT DISTINCT movie_id, tag_id FROM genome_scores),
     n AS (SELECT count(DISTINCT tag_id) AS n FROM genome_tags)
SELECT movie_id,
       count(*) FILTER (WHERE tag_id IN (SELECT tag_id FROM genome_tags)) AS n_tags,
       (SELECT n FROM n) - count(*) FILTER (WHERE tag_id IN (SELECT tag_id FROM genome_tags)) AS n_missing,
       count(*) FILTER (WHERE tag_id NOT IN (SELECT tag_id FROM genome_tags)) AS n_unknown,
       count(*) FILTER (WHERE tag_id IN (SELECT tag_id FROM genome_tags)) = (SELECT n FROM n) AS complete,
       movie_id IN (SELECT movie_id FROM movies) AS in_catalogue
FROM p GROUP BY movie_id
