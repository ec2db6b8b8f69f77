-- A period starts in a served month whose previous month was not served, and ends likewise.
WITH served AS (
    SELECT carrier, origin, dest, CAST(date_trunc('month', flight_date) AS DATE) AS m, count(*) AS n
    FROM cleaned_flights GROUP BY ALL),
starts AS (
    SELECT * FROM served s WHERE NOT EXISTS (
        SELECT 1 FROM served p WHERE p.carrier = s.carrier AND p.origin = s.origin AND p.dest = s.dest
                                 AND p.m = s.m - INTERVAL 1 MONTH)),
periods AS (
    SELECT s.carrier, s.origin, s.dest, max(t.m) AS first_month, s.m, s.n
    FROM served s JOIN starts t ON t.carrier = s.carrier AND t.origin = s.origin AND t.dest = s.dest AND t.m <= s.m
    GROUP BY ALL),
spans AS (
    SELECT carrier, origin, dest, first_month, max(m) AS last_month, count(*) AS n_months, sum(n) AS n_flights
    FROM periods GROUP BY ALL)
SELECT carrier, origin, dest, first_month, last_month, n_months, n_flights,
       date_diff('month', lag(last_month) OVER (PARTITION BY carrier, origin, dest ORDER BY first_month),
                 first_month) - 1 AS gap_months,
       last_month = (SELECT max(m) FROM served) AS ongoing
FROM spans
