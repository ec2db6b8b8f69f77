SELECT * FROM best_flights
WHERE (origin, dest, am_pm, flight_date) = (
    SELECT (origin, dest, am_pm, flight_date) FROM best_flights
    WHERE origin = (SELECT airport FROM busiest_airport) AND am_pm = 'AM'
    ORDER BY dest, flight_date LIMIT 1)
