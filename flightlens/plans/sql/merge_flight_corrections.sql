SELECT flight_date, carrier, flight_num, origin, dest, record_id, loaded_at, dep_delay, arr_delay, cancelled, diverted
FROM current_flight_versions
