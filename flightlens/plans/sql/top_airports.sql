SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, airport) AS INTEGER) AS rank, airport, n_flights
FROM (SELECT airport, count(*) AS n_flights
      FROM (SELECT origin AS airport FROM cleaned_flights
            UNION ALL
            SELECT dest FROM cleaned_flights) AS visits
      WHERE length(airport) = 3
      GROUP BY airport) AS popularity
ORDER BY n_flights DESC, airport
LIMIT 10
