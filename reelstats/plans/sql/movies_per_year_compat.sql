WITH p AS (SELECT string_split(regexp_replace(value, ',+$', ''), ',')[2] AS s FROM catalogue_feed)
SELECT COALESCE(TRY_CAST(NULLIF(regexp_extract(s, '(?:^|\()([+-]?[0-9]+)\)[^()]*$', 1), '') AS INTEGER), 0) AS year,
       count(*) AS n_movies
FROM p GROUP BY 1
