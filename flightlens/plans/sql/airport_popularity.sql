SELECT airport, count(*) AS n_flights
FROM (SELECT origin AS airport FROM cleaned_flights
      UNION ALL
      SELECT dest FROM cleaned_flights) AS visits
GROUP BY airport
