WITH sample AS (SELECT carrier, arr_delay AS x FROM cleaned_flights WHERE arr_delay > 0),
sizes AS (SELECT carrier, count(*) AS n_positive FROM sample GROUP BY carrier),
hist AS (SELECT carrier, x, count(*) AS cnt FROM sample GROUP BY carrier, x),
cum AS (SELECT carrier, x, CAST(sum(cnt) OVER (PARTITION BY carrier ORDER BY x DESC) AS DOUBLE) AS n_at_least,
               sum(cnt * ln(x)) OVER (PARTITION BY carrier ORDER BY x DESC) AS log_sum,
               max(x) OVER (PARTITION BY carrier) AS x_max
        FROM hist),
cand AS (SELECT carrier, x AS xmin, n_at_least AS n, 1 + n_at_least / (log_sum - n_at_least * ln(x)) AS alpha
         FROM cum WHERE x < x_max),
scored AS (SELECT c.carrier, c.xmin, c.n, c.alpha,
                  max(abs((1 - pow(v.x / c.xmin, 1 - c.alpha)) - (c.n - v.n_at_least) / c.n)) AS ks
           FROM cand AS c JOIN cum AS v ON v.carrier = c.carrier AND v.x >= c.xmin
           GROUP BY c.carrier, c.xmin, c.n, c.alpha)
SELECT r.carrier, s.n_positive, r.xmin, r.alpha, r.ks, CAST(r.n AS BIGINT) AS n_tail
FROM (SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY ks, xmin) AS pick FROM scored) AS r
JOIN sizes AS s ON s.carrier = r.carrier
WHERE pick = 1
