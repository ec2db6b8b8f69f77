SELECT side, code, count(*) AS n_flights
FROM (SELECT 'origin' AS side, origin AS code FROM cleaned_flights
      UNION ALL
      SELECT 'dest', dest FROM cleaned_flights) AS ends
WHERE NOT coalesce(length(code) = 3, false)
GROUP BY side, code
