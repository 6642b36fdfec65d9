SELECT parameter, state_code, county_code, date_local,
       max(max_value) AS peak_value, min(received_at) AS first_received_at
FROM county_pollutant
JOIN index_knots USING (parameter)
WHERE knot = 101 AND max_value >= low
GROUP BY ALL
