SELECT archive, member, line_no, flight_date, CAST(year(flight_date) AS INTEGER) AS year,
       carrier, flight_num, origin, dest, crs_dep_time, dep_delay, arr_delay
FROM csv_parsed
WHERE arr_delay IS NOT NULL
