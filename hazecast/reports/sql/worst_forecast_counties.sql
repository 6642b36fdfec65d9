SELECT year, month,
       row_number() OVER (
           PARTITION BY year, month ORDER BY round(global_aqi, 6) DESC, state_code, county_code
       )::INTEGER AS place,
       state_code, county_code, global_aqi
FROM (SELECT state_code, county_code, year, month, max(sub_index) AS global_aqi FROM county_holding GROUP BY ALL)
WHERE global_aqi IS NOT NULL
QUALIFY place <= 10
