SELECT request_id, 1 AS leg, leg1_date AS leg_date,
       x || ' - ' || y || ' : ' || leg1_carrier || ' ' || leg1_flight_num || ' at ' || leg1_departure_time
         || ', delay: ' || printf('%.2f', leg1_arr_delay) AS sentence
FROM plan_trips
UNION ALL
SELECT request_id, 2, leg2_date,
       y || ' - ' || z || ' : ' || leg2_carrier || ' ' || leg2_flight_num || ' at ' || leg2_departure_time
         || ', delay: ' || printf('%.2f', leg2_arr_delay)
FROM plan_trips
