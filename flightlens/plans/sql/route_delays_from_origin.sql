SELECT CAST(row_number() OVER (ORDER BY avg_dep_delay, dest) AS INTEGER) AS rank, dest, avg_dep_delay, n_flights
FROM (SELECT dest, avg(dep_delay) AS avg_dep_delay, count(*) AS n_flights
      FROM cleaned_flights
      WHERE dep_delay IS NOT NULL AND origin = (SELECT airport FROM busiest_airport)
      GROUP BY dest) AS routes
