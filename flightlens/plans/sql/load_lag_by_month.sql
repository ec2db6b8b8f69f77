WITH recs AS (SELECT DISTINCT record_id, loaded_at, flight_date, carrier, flight_num, origin, dest FROM flight_records)
SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       count(DISTINCT record_id) AS n_records,
       count(DISTINCT (flight_date, carrier, flight_num, origin, dest)) AS n_flights,
       count(DISTINCT record_id) - count(DISTINCT (flight_date, carrier, flight_num, origin, dest)) AS n_corrections,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM recs
GROUP BY 1, 2
