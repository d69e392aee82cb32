WITH first_line AS (SELECT arg_min(value, line_id) AS v FROM catalogue_feed),
     p AS (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM catalogue_feed
           WHERE value IS DISTINCT FROM (SELECT v FROM first_line))
SELECT avg(CASE WHEN regexp_matches(p[3], '^\|+$') THEN 0
                ELSE len(string_split(regexp_replace(p[3], '\|+$', ''), '|')) END)::DOUBLE AS avg_genres
FROM p WHERE len(p) >= 3
