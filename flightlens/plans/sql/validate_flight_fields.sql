WITH recs AS (SELECT DISTINCT * FROM flight_records),
flagged AS (
    SELECT record_id,
           list_filter([
               CASE WHEN arr_delay IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(arr_delay, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_arr_delay' END,
               CASE WHEN NOT coalesce(regexp_full_match(crs_dep_time, '[0-9]{1,4}')
                          AND (lpad(crs_dep_time, 4, '0') = '2400'
                               OR (substr(lpad(crs_dep_time, 4, '0'), 1, 2) <= '23' AND substr(lpad(crs_dep_time, 4, '0'), 3, 2) <= '59')), false)
                    THEN 'bad_crs_dep_time' END,
               CASE WHEN dep_delay IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(dep_delay, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_dep_delay' END,
               CASE WHEN NOT coalesce(length(dest) = 3, false) THEN 'bad_dest' END,
               CASE WHEN NOT coalesce(length(origin) = 3, false) THEN 'bad_origin' END,
               CASE WHEN NOT coalesce(flight_date BETWEEN DATE '2006-01-01' AND DATE '2008-12-31', false) THEN 'out_of_span' END,
               CASE WHEN coalesce(origin = dest, false) THEN 'self_route' END
           ], lambda r: r IS NOT NULL) AS rules
    FROM recs)
SELECT record_id, rules, CAST(len(rules) AS INTEGER) AS n_rules FROM flagged WHERE len(rules) > 0
