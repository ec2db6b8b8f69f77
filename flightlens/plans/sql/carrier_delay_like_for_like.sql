-- Every flight against all flights of other carriers on its route in its month.
WITH compared AS (
    SELECT f.record_id, f.carrier, f.arr_delay,
           (SELECT avg(o.arr_delay) FROM cleaned_flights o
            WHERE o.origin = f.origin AND o.dest = f.dest AND o.carrier <> f.carrier
              AND date_trunc('month', o.flight_date) = date_trunc('month', f.flight_date)) AS rivals
    FROM cleaned_flights f)
SELECT carrier, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay,
       count(rivals) AS n_comparable, avg(arr_delay - rivals) AS avg_excess
FROM compared GROUP BY carrier
