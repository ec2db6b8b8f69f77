WITH e AS (SELECT DISTINCT origin AS a, dest AS b FROM cleaned_flights
           WHERE year = 2008 AND length(origin) = 3 AND length(dest) = 3 AND origin <> dest),
w2 AS (SELECT DISTINCT p.a, e.b FROM e AS p JOIN e ON p.b = e.a),
w3 AS (SELECT DISTINCT p.a, e.b FROM w2 AS p JOIN e ON p.b = e.a),
w4 AS (SELECT DISTINCT p.a, e.b FROM w3 AS p JOIN e ON p.b = e.a)
SELECT a AS from_airport, b AS to_airport, CAST(min(k) AS INTEGER) AS min_legs
FROM (SELECT a, b, 1 AS k FROM e UNION ALL SELECT a, b, 2 FROM w2
      UNION ALL SELECT a, b, 3 FROM w3 UNION ALL SELECT a, b, 4 FROM w4) AS walks
WHERE a <> b
GROUP BY a, b
