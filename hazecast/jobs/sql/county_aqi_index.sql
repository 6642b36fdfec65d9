SELECT state_code, county_code, year, month,
       coalesce(max(sub_index) FILTER (parameter = '44201'), 0) AS aqi_44201,
       coalesce(max(sub_index) FILTER (parameter = '42401'), 0) AS aqi_42401,
       coalesce(max(sub_index) FILTER (parameter = '42101'), 0) AS aqi_42101,
       coalesce(max(sub_index) FILTER (parameter = '42602'), 0) AS aqi_42602,
       coalesce(max(sub_index) FILTER (parameter = '88502'), 0) AS aqi_88502,
       coalesce(max(sub_index) FILTER (parameter = '88101'), 0) AS aqi_88101,
       coalesce(max(sub_index), 0) AS global_aqi
FROM county_pollutant_outlook
GROUP BY ALL
