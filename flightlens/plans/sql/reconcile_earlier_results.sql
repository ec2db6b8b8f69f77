WITH lines AS (
    SELECT kind, origin, dest, CASE WHEN kind <> 'best_legs' THEN carrier END AS carrier, am_pm, flight_date,
           count(*) AS n_lines, arg_max(value, (source, line_no)) AS earlier_value
    FROM import_result_text GROUP BY ALL),
visits AS (SELECT origin AS airport FROM cleaned_flights UNION ALL SELECT dest FROM cleaned_flights),
results AS (
    SELECT 'airport_counts' AS kind, airport AS origin, NULL AS dest, NULL AS carrier, NULL AS am_pm,
           CAST(NULL AS DATE) AS flight_date, CAST(count(*) AS DOUBLE) AS current_value FROM visits GROUP BY ALL
    UNION ALL SELECT 'carrier_arrival', NULL, NULL, carrier, NULL, NULL, avg(arr_delay)
    FROM cleaned_flights GROUP BY ALL
    UNION ALL SELECT 'origin_carrier_departure', origin, NULL, carrier, NULL, NULL, avg(dep_delay)
    FROM cleaned_flights WHERE dep_delay IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'route_departure', origin, dest, NULL, NULL, NULL, avg(dep_delay)
    FROM cleaned_flights WHERE dep_delay IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'route_carrier_arrival', origin, dest, carrier, NULL, NULL, avg(arr_delay)
    FROM cleaned_flights GROUP BY ALL
    UNION ALL SELECT 'best_legs', origin, dest, NULL, am_pm, flight_date, arr_delay FROM best_flights)
SELECT coalesce(l.kind, r.kind) AS kind, coalesce(l.origin, r.origin) AS origin, coalesce(l.dest, r.dest) AS dest,
       coalesce(l.carrier, r.carrier) AS carrier, coalesce(l.am_pm, r.am_pm) AS am_pm,
       coalesce(l.flight_date, r.flight_date) AS flight_date, coalesce(n_lines, 0) AS n_lines,
       earlier_value, current_value, current_value - earlier_value AS difference,
       CASE WHEN r.kind IS NULL THEN 'earlier_only' WHEN l.kind IS NULL THEN 'current_only' ELSE 'both' END AS status
FROM lines l FULL JOIN results r
  ON l.kind = r.kind AND l.origin IS NOT DISTINCT FROM r.origin AND l.dest IS NOT DISTINCT FROM r.dest
 AND l.carrier IS NOT DISTINCT FROM r.carrier AND l.am_pm IS NOT DISTINCT FROM r.am_pm
 AND l.flight_date IS NOT DISTINCT FROM r.flight_date
