SELECT p.parameter, state_code, county_code, year, count(*) AS months,
       avg(p.level) AS mean_level, max(p.level) AS peak_level, avg(t.level) AS mean_temp
FROM county_months AS p
LEFT JOIN (SELECT * FROM county_months WHERE source = 'daily_weather' AND parameter = 'TEMP') AS t
    USING (state_code, county_code, year, month)
WHERE p.source = 'daily_pollutant' AND p.level IS NOT NULL AND state_code = 6 AND year >= 2015
GROUP BY ALL
