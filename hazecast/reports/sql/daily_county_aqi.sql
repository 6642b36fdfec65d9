SELECT state_code, county_code, date_local, max(sub_index) AS aqi,
       min(parameter) FILTER (worst - sub_index <= 1e-9) AS defining_parameter, count(DISTINCT site_id) AS sites
FROM (SELECT *, max(sub_index) OVER (PARTITION BY state_code, county_code, date_local) AS worst FROM indexed_readings)
GROUP BY ALL
