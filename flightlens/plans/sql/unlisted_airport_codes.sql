SELECT airport, n_flights FROM airport_popularity
WHERE length(airport) = 3 AND airport NOT IN (SELECT airport FROM airports)
