SELECT DISTINCT * FROM flight_records
