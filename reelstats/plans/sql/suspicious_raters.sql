WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
     v AS (SELECT user_id, rating, count(*) AS c FROM r GROUP BY 1, 2),
     u AS (SELECT user_id, sum(c) AS n_rows, arg_max(rating, (c, rating)) AS top_value, max(c) AS top_c FROM v GROUP BY 1),
     d AS (SELECT user_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM r) GROUP BY 1)
SELECT user_id, n_rows, top_value, top_c / n_rows AS top_share, n_rows - n_distinct AS n_repeats
FROM u JOIN d USING (user_id) WHERE n_rows >= 1000 AND top_c / n_rows >= 0.9
