WITH per_year AS (
    SELECT year, airport, count(*) AS n_flights
    FROM (SELECT year, origin AS airport FROM cleaned_flights UNION ALL SELECT year, dest FROM cleaned_flights) AS v
    WHERE length(airport) = 3
    GROUP BY year, airport),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY n_flights DESC) AS INTEGER) AS rank FROM per_year)
SELECT r.year, r.airport, r.n_flights, r.rank, p.rank AS prev_rank, CAST(p.rank - r.rank AS INTEGER) AS rank_change
FROM ranked AS r LEFT JOIN ranked AS p ON p.airport = r.airport AND p.year = r.year - 1
