SELECT CAST(row_number() OVER (ORDER BY avg_arr_delay, carrier) AS INTEGER) AS rank, carrier, avg_arr_delay, n_flights
FROM (SELECT carrier, avg(arr_delay) AS avg_arr_delay, count(*) AS n_flights
      FROM cleaned_flights GROUP BY carrier) AS means
ORDER BY avg_arr_delay, carrier
LIMIT 10
