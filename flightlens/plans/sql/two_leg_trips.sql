SELECT l1.origin AS x, l1.dest AS y, l2.dest AS z,
       l1.flight_date AS leg1_date, l1.carrier AS leg1_carrier, l1.flight_num AS leg1_flight_num,
       l1.departure_time AS leg1_departure_time, l1.arr_delay AS leg1_arr_delay,
       l2.flight_date AS leg2_date, l2.carrier AS leg2_carrier, l2.flight_num AS leg2_flight_num,
       l2.departure_time AS leg2_departure_time, l2.arr_delay AS leg2_arr_delay
FROM best_flights AS l1
JOIN best_flights AS l2
  ON l1.dest = l2.origin AND l2.flight_date = l1.flight_date + 2
WHERE l1.am_pm = 'AM' AND l2.am_pm = 'PM'
  AND l1.flight_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31'
  AND l2.flight_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31'
