SELECT x, CAST(n_at_least AS BIGINT) AS n_at_least, CAST(n_at_least AS DOUBLE) / total AS ccdf
FROM (SELECT x, sum(cnt) OVER (ORDER BY x DESC) AS n_at_least, sum(cnt) OVER () AS total
      FROM (SELECT x, count(*) AS cnt FROM popularity_sample GROUP BY x) AS hist) AS cum
