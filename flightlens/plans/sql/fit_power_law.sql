WITH hist AS (SELECT x, count(*) AS cnt FROM popularity_sample GROUP BY x),
cum AS (SELECT x, CAST(sum(cnt) OVER (ORDER BY x DESC) AS DOUBLE) AS n_at_least,
               sum(cnt * ln(x)) OVER (ORDER BY x DESC) AS log_sum
        FROM hist),
cand AS (SELECT x AS xmin, n_at_least AS n, 1 + n_at_least / (log_sum - n_at_least * ln(x)) AS alpha
         FROM cum WHERE x < (SELECT max(x) FROM hist)),
scored AS (SELECT c.xmin, c.n, c.alpha,
                  max(abs((1 - pow(v.x / c.xmin, 1 - c.alpha)) - (c.n - v.n_at_least) / c.n)) AS ks
           FROM cand AS c JOIN cum AS v ON v.x >= c.xmin
           GROUP BY c.xmin, c.n, c.alpha)
SELECT xmin, alpha, ks, CAST(n AS BIGINT) AS n_tail FROM scored ORDER BY ks, xmin LIMIT 1
