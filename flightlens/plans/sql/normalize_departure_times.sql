WITH recs AS (SELECT DISTINCT record_id, crs_dep_time FROM flight_records),
padded AS (
    SELECT record_id,
           CASE WHEN regexp_full_match(crs_dep_time, '[0-9]{1,4}')
                     AND (lpad(crs_dep_time, 4, '0') = '2400'
                          OR (substr(lpad(crs_dep_time, 4, '0'), 1, 2) <= '23' AND substr(lpad(crs_dep_time, 4, '0'), 3, 2) <= '59'))
                THEN lpad(crs_dep_time, 4, '0') END AS hhmm
    FROM recs)
SELECT record_id, hhmm,
       CASE WHEN hhmm < '1200' THEN 'AM' WHEN hhmm >= '1200' THEN 'PM' END AS half_day,
       substr(hhmm, 1, 2) || ':' || substr(hhmm, 3, 2) AS clock,
       CAST(CAST(substr(hhmm, 1, 2) AS INTEGER) * 60 + CAST(substr(hhmm, 3, 2) AS INTEGER) AS INTEGER) AS minute_of_day
FROM padded
