WITH sample AS (SELECT year, CAST(count(*) AS DOUBLE) AS x
                FROM (SELECT year, origin AS airport FROM cleaned_flights
                      UNION ALL SELECT year, dest FROM cleaned_flights) AS visits
                WHERE length(airport) = 3
                GROUP BY year, airport),
hist AS (SELECT year, x, count(*) AS cnt FROM sample GROUP BY year, x),
cum AS (SELECT year, x, CAST(sum(cnt) OVER (PARTITION BY year ORDER BY x DESC) AS DOUBLE) AS n_at_least,
               sum(cnt * ln(x)) OVER (PARTITION BY year ORDER BY x DESC) AS log_sum,
               max(x) OVER (PARTITION BY year) AS x_max
        FROM hist),
cand AS (SELECT year, x AS xmin, n_at_least AS n, 1 + n_at_least / (log_sum - n_at_least * ln(x)) AS alpha
         FROM cum WHERE x < x_max),
scored AS (SELECT c.year, c.xmin, c.n, c.alpha,
                  max(abs((1 - pow(v.x / c.xmin, 1 - c.alpha)) - (c.n - v.n_at_least) / c.n)) AS ks
           FROM cand AS c JOIN cum AS v ON v.year = c.year AND v.x >= c.xmin
           GROUP BY c.year, c.xmin, c.n, c.alpha)
SELECT year, xmin, alpha, ks, CAST(n AS BIGINT) AS n_tail
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY ks, xmin) AS pick FROM scored) AS ranked
WHERE pick = 1
