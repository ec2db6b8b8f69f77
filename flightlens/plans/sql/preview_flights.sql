SELECT CAST(row_number() OVER (ORDER BY flight_date, origin, dest, carrier, flight_num, record_id) AS INTEGER) AS position, *
FROM cleaned_flights
ORDER BY flight_date, origin, dest, carrier, flight_num, record_id
LIMIT 20
