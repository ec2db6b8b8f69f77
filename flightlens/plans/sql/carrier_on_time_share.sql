SELECT carrier, year, CAST(month(flight_date) AS INTEGER) AS month, count(*) AS n_flights,
       count(*) FILTER (WHERE arr_delay <= 15) AS n_on_time,
       count(*) FILTER (WHERE arr_delay <= 15) / count(*) AS on_time_share
FROM cleaned_flights
GROUP BY carrier, year, month(flight_date)
