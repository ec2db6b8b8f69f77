SELECT origin, rank, dest, avg_dep_delay, n_flights
FROM (SELECT origin, dest, avg_dep_delay, n_flights,
             CAST(row_number() OVER (PARTITION BY origin ORDER BY avg_dep_delay, dest) AS INTEGER) AS rank
      FROM (SELECT origin, dest, avg(dep_delay) AS avg_dep_delay, count(*) AS n_flights
            FROM cleaned_flights WHERE dep_delay IS NOT NULL
            GROUP BY origin, dest) AS means) AS ranked
WHERE rank <= 10
