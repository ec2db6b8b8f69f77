SELECT airport, flight_date, CAST(sum(dep) AS BIGINT) AS n_departures, CAST(sum(arr) AS BIGINT) AS n_arrivals,
       CAST(sum(dep) + sum(arr) AS BIGINT) AS n_flights
FROM (SELECT origin AS airport, flight_date, 1 AS dep, 0 AS arr FROM cleaned_flights
      UNION ALL
      SELECT dest, flight_date, 0, 1 FROM cleaned_flights) AS ends
GROUP BY airport, flight_date
