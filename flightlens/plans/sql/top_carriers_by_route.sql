SELECT origin, dest, rank, carrier, avg_arr_delay, n_flights
FROM (SELECT origin, dest, carrier, avg_arr_delay, n_flights,
             CAST(row_number() OVER (PARTITION BY origin, dest ORDER BY avg_arr_delay, carrier) AS INTEGER) AS rank
      FROM (SELECT origin, dest, carrier, avg(arr_delay) AS avg_arr_delay, count(*) AS n_flights
            FROM cleaned_flights
            GROUP BY origin, dest, carrier) AS means) AS ranked
WHERE rank <= 10
