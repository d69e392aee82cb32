WITH first_line AS (SELECT arg_min(value, line_id) AS v FROM catalogue_feed),
     l AS (SELECT CAST(regexp_extract(value, '^([0-9]+),', 1) AS BIGINT) AS movie_id,
                  regexp_extract(value, '^[^,]*,(.*),[^,]*$', 1) AS title
           FROM catalogue_feed WHERE value IS DISTINCT FROM (SELECT v FROM first_line)
             AND regexp_matches(value, '^[0-9]+,.*,')),
     r AS (SELECT s.movie_id, t.tag,
                  row_number() OVER (PARTITION BY s.movie_id ORDER BY s.relevance DESC, t.tag, s.tag_id) AS rk
           FROM genome_scores s JOIN genome_tags t USING (tag_id)),
     tl AS (SELECT movie_id, string_agg(tag, ', ' ORDER BY rk) AS tags FROM r WHERE rk <= 5 GROUP BY movie_id)
SELECT title, tags FROM l JOIN tl USING (movie_id)
