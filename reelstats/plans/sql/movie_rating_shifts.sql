WITH clean AS (
  SELECT DISTINCT * FROM ratings WHERE valid_row(rating, ts) AND movie_id IN (SELECT movie_id FROM movies)),
r AS (SELECT movie_id, CAST(date_trunc('month', utc_day(ts)) AS DATE) AS month, CAST(rating * 2 AS HUGEINT) AS h FROM clean),
months AS (SELECT DISTINCT movie_id, month FROM r),
sides AS (
  SELECT m.movie_id, m.month, r.month >= m.month AS after, count(*)::HUGEINT AS n, sum(h)::HUGEINT AS s, sum(h * h)::HUGEINT AS q
  FROM months m JOIN r USING (movie_id) GROUP BY m.movie_id, m.month, r.month >= m.month),
split AS (
  SELECT b.movie_id, b.month, b.n AS nb, b.s AS sb, a.n AS na, a.s AS sa,
         (b.n * b.q - b.s * b.s) * a.n + (a.n * a.q - a.s * a.s) * b.n AS over, a.n * b.n AS under,
         ((a.n + b.n) * (a.q + b.q) - (a.s + b.s) * (a.s + b.s)) / (a.n + b.n) AS whole
  FROM sides b JOIN sides a ON a.movie_id = b.movie_id AND a.month = b.month AND a.after AND NOT b.after
  WHERE a.n >= 20 AND b.n >= 20)
SELECT movie_id, month, CAST(nb AS BIGINT) AS n_before, sb / nb / 2 AS mean_before, CAST(na AS BIGINT) AS n_after,
       sa / na / 2 AS mean_after, CASE WHEN whole > 0 THEN over / under / whole END AS unexplained
FROM split x
WHERE NOT EXISTS (
  FROM split y WHERE y.movie_id = x.movie_id
    AND (y.over * x.under < x.over * y.under OR (y.over * x.under = x.over * y.under AND y.month < x.month)))
