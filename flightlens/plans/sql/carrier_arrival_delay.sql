SELECT carrier, avg(arr_delay) AS avg_arr_delay, count(*) AS n_flights
FROM cleaned_flights
GROUP BY carrier
