SELECT 'route' AS level, origin, dest, count(*) AS n_flights, avg(dep_delay) AS avg_dep_delay
FROM cleaned_flights WHERE dep_delay IS NOT NULL GROUP BY origin, dest
UNION ALL
SELECT 'origin', origin, NULL, count(*), avg(dep_delay)
FROM cleaned_flights WHERE dep_delay IS NOT NULL GROUP BY origin
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(dep_delay)
FROM cleaned_flights WHERE dep_delay IS NOT NULL HAVING count(*) > 0
