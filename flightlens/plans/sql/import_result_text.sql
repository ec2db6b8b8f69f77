WITH parsed AS (
    SELECT source, line_no, line, split_part(source, '/', 1) AS kind,
           string_split(line, chr(9)) AS parts,
           string_split(string_split(line, chr(9))[1], ' ') AS kf,
           string_split(string_split(line, chr(9))[2], ' ') AS vf
    FROM result_lines
), typed AS (
    SELECT source, line_no, kind, len(parts) = 2 AS one_tab, kf, vf,
           CASE WHEN kind IN ('airport_counts', 'origin_carrier_departure', 'route_departure', 'route_carrier_arrival', 'best_legs') THEN kf[1] END AS origin,
           CASE WHEN kind IN ('route_departure', 'route_carrier_arrival', 'best_legs') THEN kf[2] END AS dest,
           CASE kind WHEN 'carrier_arrival' THEN parts[1]
                     WHEN 'origin_carrier_departure' THEN array_to_string(kf[2:], ' ')
                     WHEN 'route_carrier_arrival' THEN array_to_string(kf[3:], ' ')
                     WHEN 'best_legs' THEN array_to_string(vf[1:len(vf) - 3], ' ') END AS carrier,
           CASE WHEN kind = 'best_legs' THEN kf[3] END AS am_pm,
           CASE WHEN kind = 'best_legs' AND regexp_full_match(kf[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(kf[4], '%Y-%m-%d') AS DATE) END AS flight_date,
           CASE WHEN kind = 'best_legs' THEN vf[len(vf) - 2] END AS flight_num,
           CASE WHEN kind = 'best_legs' THEN vf[len(vf) - 1] END AS departure_time,
           CASE WHEN kind = 'airport_counts' AND len(vf) = 1 AND regexp_full_match(vf[1], '[0-9]+') THEN CAST(vf[1] AS DOUBLE)
                WHEN kind IN ('carrier_arrival', 'origin_carrier_departure', 'route_departure', 'route_carrier_arrival')
                     AND len(vf) = 1 AND regexp_full_match(vf[1], '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN CAST(vf[1] AS DOUBLE)
                WHEN kind = 'best_legs' AND regexp_full_match(vf[len(vf)], '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN CAST(vf[len(vf)] AS DOUBLE)
           END AS value
    FROM parsed
)
SELECT source, line_no, kind, origin, dest, carrier, am_pm, flight_date, flight_num, departure_time, value
FROM typed
WHERE one_tab AND value IS NOT NULL
  AND CASE kind WHEN 'airport_counts' THEN len(kf) = 1 AND length(kf[1]) = 3
                WHEN 'carrier_arrival' THEN true
                WHEN 'origin_carrier_departure' THEN len(kf) >= 2
                WHEN 'route_departure' THEN len(kf) = 2
                WHEN 'route_carrier_arrival' THEN len(kf) >= 3
                WHEN 'best_legs' THEN len(kf) = 4 AND length(kf[1]) = 3 AND length(kf[2]) = 3
                                      AND kf[3] IN ('AM', 'PM') AND flight_date IS NOT NULL AND len(vf) >= 4
                ELSE false END
