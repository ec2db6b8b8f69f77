WITH stored AS (
    SELECT CAST(year(flight_date) AS INTEGER) AS year, count(*) AS n_rows,
           count(DISTINCT record_id) AS n_records,
           count(DISTINCT (flight_date, carrier, flight_num, origin, dest)) AS n_flights
    FROM flight_records GROUP BY 1),
kept AS (SELECT year, count(*) AS n_cleaned FROM cleaned_flights GROUP BY year)
SELECT s.year, s.n_rows, s.n_records, s.n_flights, coalesce(k.n_cleaned, 0) AS n_cleaned
FROM stored AS s LEFT JOIN kept AS k ON s.year = k.year
