SELECT CASE grouping(state_code, county_code) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'nation' END AS level,
       parameter, state_code, county_code, year, month, count(*) AS readings,
       avg(observation_count) AS observation_count, avg(observation_percent) AS observation_percent,
       avg(max_value) AS max_value, avg(max_hour) AS max_hour, avg(arithmetic_mean) AS arithmetic_mean
FROM county_pollutant
GROUP BY parameter, year, month, ROLLUP (state_code, county_code)
