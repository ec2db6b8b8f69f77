SELECT carrier, year, CAST(month(flight_date) AS INTEGER) AS month, count(*) AS n_flights,
       avg(arr_delay) AS avg_arr_delay, count(dep_delay) AS n_dep, avg(dep_delay) AS avg_dep_delay
FROM cleaned_flights
GROUP BY carrier, year, month(flight_date)
