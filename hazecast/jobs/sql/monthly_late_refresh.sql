SELECT parameter, state_code, county_code, year, month, count(*) AS readings, avg(level) AS max_value,
       avg(level) FILTER (is_old) AS previous_max_value,
       CASE WHEN bool_and(is_old) THEN 'untouched' WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END AS status
FROM (SELECT *, received_at < TIMESTAMP '2018-01-01' AS is_old FROM county_pollutant)
GROUP BY ALL
