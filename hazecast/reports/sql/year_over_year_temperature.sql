WITH months AS (
    SELECT state_code, year, month, avg(level) AS mean_temp FROM state_weather WHERE parameter = 'TEMP' GROUP BY ALL
)
SELECT *, if(abs(mean_temp - previous_temp) <= 1e-9, 0, mean_temp - previous_temp) AS diff
FROM months
LEFT JOIN (SELECT state_code, year + 1 AS year, month, mean_temp AS previous_temp FROM months)
    USING (state_code, year, month)
