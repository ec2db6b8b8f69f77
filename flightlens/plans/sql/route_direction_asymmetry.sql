WITH per_route AS (
    SELECT origin, dest, count(*) AS n, avg(arr_delay) AS a
    FROM cleaned_flights
    WHERE length(origin) = 3 AND length(dest) = 3 AND origin <> dest
    GROUP BY origin, dest)
SELECT x.origin AS a, x.dest AS b, x.n AS n_ab, y.n AS n_ba, x.a AS avg_ab, y.a AS avg_ba, x.a - y.a AS diff
FROM per_route AS x JOIN per_route AS y ON x.origin = y.dest AND x.dest = y.origin
WHERE x.origin < x.dest
