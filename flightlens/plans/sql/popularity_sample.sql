-- Departures plus arrivals of every three-character airport code, as doubles.
SELECT CAST(n_flights AS DOUBLE) AS x FROM airport_popularity WHERE length(airport) = 3 AND n_flights > 0
