SELECT carrier, flight_date, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay
FROM cleaned_flights
GROUP BY carrier, flight_date
