SELECT y, leg1_date, count(*) AS n_trips, count(DISTINCT x) AS n_origins, count(DISTINCT z) AS n_destinations
FROM two_leg_trips
GROUP BY y, leg1_date
