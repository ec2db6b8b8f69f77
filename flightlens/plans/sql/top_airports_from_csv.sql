SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, airport) AS INTEGER) AS rank, airport, n_flights
FROM (SELECT airport, count(*) AS n_flights
      FROM (SELECT origin AS airport FROM csv_parsed WHERE arr_delay IS NOT NULL
            UNION ALL
            SELECT dest FROM csv_parsed WHERE arr_delay IS NOT NULL) AS visits
      WHERE length(airport) = 3
      GROUP BY airport) AS counts
ORDER BY n_flights DESC, airport
LIMIT 10
