-- The latest version of every flight, whatever its delays or cancellation.
SELECT * EXCLUDE (version_rank)
FROM (SELECT *, row_number() OVER (PARTITION BY flight_date, carrier, flight_num, origin, dest
                                   ORDER BY loaded_at DESC, record_id DESC) AS version_rank
      FROM flight_records) AS v
WHERE version_rank = 1
