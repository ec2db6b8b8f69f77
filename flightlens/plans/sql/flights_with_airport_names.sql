SELECT f.record_id, f.origin, f.dest,
       o.airport_name AS origin_name, o.city_name AS origin_city, o.state AS origin_state,
       d.airport_name AS dest_name, d.city_name AS dest_city, d.state AS dest_state
FROM cleaned_flights AS f
LEFT JOIN airports AS o ON o.airport = f.origin
LEFT JOIN airports AS d ON d.airport = f.dest
