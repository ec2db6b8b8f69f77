SELECT origin, dest, am_pm, flight_date, carrier, flight_num,
       substr(crs_dep_time, 1, 2) || ':' || substr(crs_dep_time, 3, 2) AS departure_time,
       arr_delay
FROM (SELECT *,
             CASE WHEN crs_dep_time < '1200' THEN 'AM' ELSE 'PM' END AS am_pm,
             row_number() OVER (PARTITION BY origin, dest, CASE WHEN crs_dep_time < '1200' THEN 'AM' ELSE 'PM' END, flight_date
                                ORDER BY arr_delay, crs_dep_time, carrier, flight_num) AS pick
      FROM cleaned_flights
      WHERE length(origin) = 3 AND length(dest) = 3 AND crs_dep_time IS NOT NULL) AS ranked
WHERE pick = 1
