SELECT r.request_id, t.*
FROM parse_trip_requests AS r
JOIN two_leg_trips AS t
  ON r.x = t.x AND r.y = t.y AND r.z = t.z AND r.first_date = t.leg1_date
