-- Data lines of .csv members as flight fields picked by header name.
SELECT archive, member, line_no, line,
       CASE WHEN regexp_full_match(vals[list_position(header, 'FlightDate')], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(vals[list_position(header, 'FlightDate')], '%Y-%m-%d') AS DATE) END AS flight_date,
       vals[list_position(header, 'UniqueCarrier')] AS carrier,
       vals[list_position(header, 'FlightNum')] AS flight_num,
       vals[list_position(header, 'Origin')] AS origin,
       vals[list_position(header, 'Dest')] AS dest,
       vals[list_position(header, 'CRSDepTime')] AS crs_dep_time,
       CASE WHEN regexp_full_match(regexp_replace(vals[list_position(header, 'DepDelay')], '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(vals[list_position(header, 'DepDelay')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dep_delay,
       CASE WHEN regexp_full_match(regexp_replace(vals[list_position(header, 'ArrDelay')], '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(vals[list_position(header, 'ArrDelay')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS arr_delay
FROM csv_classified
WHERE kind = 'data'
