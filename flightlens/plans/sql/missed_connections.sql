SELECT a.dest AS hub, a.carrier, count(*) AS n_connections,
       count(*) FILTER (WHERE b.leaves_at + b.dep_delay < a.due_at + a.arr_delay) AS n_missed,
       count(*) FILTER (WHERE b.leaves_at + b.dep_delay < a.due_at + a.arr_delay) / count(*) AS missed_share
FROM timed_flights a JOIN timed_flights b
  ON a.dest = b.origin AND a.carrier = b.carrier AND b.leaves_at - a.due_at BETWEEN 30 AND 180
WHERE b.dep_delay IS NOT NULL
GROUP BY a.dest, a.carrier
