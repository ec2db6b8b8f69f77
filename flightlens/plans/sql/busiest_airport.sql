-- The busiest three-character airport code, the default airport of lookups.
SELECT airport FROM airport_popularity WHERE length(airport) = 3 ORDER BY n_flights DESC, airport LIMIT 1
