-- Cleaned flights with scheduled arrival clock and day, and minutes since 1970 of both scheduled times.
SELECT *,
       date_diff('day', DATE '1970-01-01', flight_date) * 1440
           + CAST(crs_dep_time[1:2] AS INT) * 60 + CAST(crs_dep_time[3:4] AS INT) AS leaves_at,
       date_diff('day', DATE '1970-01-01', arrival_day) * 1440
           + CAST(crs_arr_time[1:2] AS INT) * 60 + CAST(crs_arr_time[3:4] AS INT) AS due_at
FROM (SELECT *, flight_date + CASE WHEN crs_arr_time < crs_dep_time THEN 1 ELSE 0 END AS arrival_day
      FROM (SELECT c.*,
                   CASE WHEN regexp_full_match(r.crs_arr_time, '[0-9]{1,4}')
                             AND (lpad(r.crs_arr_time, 4, '0') = '2400'
                                  OR (lpad(r.crs_arr_time, 4, '0')[1:2] <= '23'
                                      AND lpad(r.crs_arr_time, 4, '0')[3:4] <= '59'))
                        THEN lpad(r.crs_arr_time, 4, '0') END AS crs_arr_time
            FROM cleaned_flights c
            JOIN (SELECT DISTINCT record_id, crs_arr_time FROM flight_records) r USING (record_id)
            WHERE c.crs_dep_time IS NOT NULL))
