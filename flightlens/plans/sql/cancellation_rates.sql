SELECT carrier, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       count(*) AS n_flights,
       count(*) FILTER (WHERE cancelled = 1) AS n_cancelled,
       count(*) FILTER (WHERE diverted = 1) AS n_diverted,
       count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancel_rate
FROM current_flight_versions
GROUP BY 1, 2, 3
