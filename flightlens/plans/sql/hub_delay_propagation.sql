WITH departures AS (
    SELECT origin AS hub, flight_date AS day, CAST(crs_dep_time[1:2] AS INT) AS hour, avg(dep_delay) AS y
    FROM timed_flights WHERE dep_delay IS NOT NULL GROUP BY ALL),
days AS (
    SELECT d.hub, d.day, d.hour, d.y, avg(a.arr_delay) AS x
    FROM departures d JOIN timed_flights a
      ON a.dest = d.hub AND a.arrival_day = d.day AND CAST(a.crs_arr_time[1:2] AS INT) < d.hour
    GROUP BY ALL)
SELECT hub, hour, count(*) AS n_days, avg(x) AS avg_arr_delay, avg(y) AS avg_dep_delay,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS carry_over,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM days GROUP BY hub, hour
