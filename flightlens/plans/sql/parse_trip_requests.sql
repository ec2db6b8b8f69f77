SELECT request_id, x, y, z, first_date, second_date,
       CASE WHEN from_airport IS NULL OR via_airport IS NULL OR to_airport IS NULL OR first_day IS NULL THEN 'missing_field'
            WHEN first_date IS NULL THEN 'bad_date'
            WHEN NOT (regexp_full_match(x, '[A-Z]{3}') AND regexp_full_match(y, '[A-Z]{3}') AND regexp_full_match(z, '[A-Z]{3}')) THEN 'bad_airport'
            WHEN NOT (first_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31'
                      AND second_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31') THEN 'outside_2008'
            ELSE 'ok' END AS status
FROM (SELECT request_id, from_airport, via_airport, to_airport, first_day,
             upper(regexp_replace(from_airport, '^\s+|\s+$', '', 'g')) AS x,
             upper(regexp_replace(via_airport, '^\s+|\s+$', '', 'g')) AS y,
             upper(regexp_replace(to_airport, '^\s+|\s+$', '', 'g')) AS z,
             CASE WHEN regexp_full_match(first_day, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                  THEN CAST(try_strptime(first_day, '%d/%m/%Y') AS DATE) END AS first_date,
             CASE WHEN regexp_full_match(first_day, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                  THEN CAST(try_strptime(first_day, '%d/%m/%Y') AS DATE) + 2 END AS second_date
      FROM trip_requests) AS normalised
