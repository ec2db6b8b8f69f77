SELECT request_id, x, y, z, first_date, has_leg1, has_leg2,
       CASE WHEN NOT has_leg1 AND NOT has_leg2 THEN 'no_legs'
            WHEN NOT has_leg1 THEN 'no_first_leg'
            ELSE 'no_second_leg' END AS reason
FROM (SELECT r.request_id, r.x, r.y, r.z, r.first_date,
             EXISTS (SELECT 1 FROM best_flights b
                     WHERE b.origin = r.x AND b.dest = r.y AND b.am_pm = 'AM' AND b.flight_date = r.first_date) AS has_leg1,
             EXISTS (SELECT 1 FROM best_flights b
                     WHERE b.origin = r.y AND b.dest = r.z AND b.am_pm = 'PM' AND b.flight_date = r.second_date) AS has_leg2
      FROM parse_trip_requests AS r
      WHERE r.status = 'ok') AS flagged
WHERE NOT (has_leg1 AND has_leg2)
