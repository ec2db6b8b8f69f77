WITH versions AS (
    SELECT DISTINCT record_id, flight_date, carrier, flight_num, origin, dest, loaded_at, dep_delay, arr_delay,
           cancelled, diverted,
           CASE WHEN regexp_full_match(trim(arr_delay), '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(arr_delay) AS DOUBLE) END AS delay
    FROM flight_records)
SELECT record_id, flight_date, carrier, flight_num, origin, dest,
       row_number() OVER w AS version,
       loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to,
       lead(record_id) OVER w IS NULL AS is_current,
       dep_delay, arr_delay, cancelled, diverted,
       delay - lag(delay) OVER w AS arr_delay_change
FROM versions
WINDOW w AS (PARTITION BY flight_date, carrier, flight_num, origin, dest ORDER BY loaded_at, record_id)
