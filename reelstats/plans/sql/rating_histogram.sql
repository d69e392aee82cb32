SELECT rating, count(*) AS n_rows,
       COALESCE(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false) AS on_grid,
       count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
