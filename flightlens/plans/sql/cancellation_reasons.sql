SELECT carrier, year, cancellation_code, n_cancelled,
       n_cancelled / sum(n_cancelled) OVER (PARTITION BY carrier, year) AS share
FROM (SELECT carrier, CAST(year(flight_date) AS INTEGER) AS year, cancellation_code, count(*) AS n_cancelled
      FROM current_flight_versions
      WHERE cancelled = 1
      GROUP BY 1, 2, 3) AS counts
