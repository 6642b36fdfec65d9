SELECT state_code, county_code, year, month,
       avg(level) FILTER (kind = 'WIND wind speed') AS am_wind,
       avg(level) FILTER (kind = 'TEMP temperature') AS am_temp,
       avg(level) FILTER (kind = 'RH_DP relative humidity') AS am_rh,
       avg(level) FILTER (kind = 'PRESS pressure') AS am_press,
       count(*) - count(*) FILTER (
           kind IN ('WIND wind speed', 'TEMP temperature', 'RH_DP relative humidity', 'PRESS pressure')
       ) AS excluded
FROM (SELECT *, parameter || ' ' || lower(trim(quantity, ' ')) AS kind FROM county_weather)
GROUP BY ALL
