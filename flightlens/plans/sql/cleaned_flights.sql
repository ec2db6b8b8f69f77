-- The cleaned flights: the latest version of every flight (largest loaded_at,
-- then record_id), kept when its arrival delay is a plain signed decimal.
SELECT record_id,
       flight_date,
       CAST(year(flight_date) AS INTEGER) AS year,
       carrier,
       flight_num,
       origin,
       dest,
       CASE WHEN regexp_full_match(crs_dep_time, '[0-9]{1,4}')
                 AND (lpad(crs_dep_time, 4, '0') = '2400'
                      OR (substr(lpad(crs_dep_time, 4, '0'), 1, 2) <= '23'
                          AND substr(lpad(crs_dep_time, 4, '0'), 3, 2) <= '59'))
            THEN lpad(crs_dep_time, 4, '0') END AS crs_dep_time,
       CASE WHEN regexp_full_match(regexp_replace(dep_delay, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(dep_delay, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dep_delay,
       CAST(regexp_replace(arr_delay, '^\s+|\s+$', '', 'g') AS DOUBLE) AS arr_delay
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY flight_date, carrier, flight_num, origin, dest
                              ORDER BY loaded_at DESC, record_id DESC) AS version_rank
    FROM flight_records
) AS versions
WHERE version_rank = 1
  AND regexp_full_match(regexp_replace(arr_delay, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
