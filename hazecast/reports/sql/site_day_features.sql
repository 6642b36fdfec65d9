SELECT *
FROM (SELECT parameter, site_id, date_local, count(*) AS readings, avg(level) AS max_value FROM pollutant GROUP BY ALL)
JOIN (
    SELECT site_id, date_local,
           avg(level) FILTER (parameter = 'WIND') AS am_wind, avg(level) FILTER (parameter = 'TEMP') AS am_temp,
           avg(level) FILTER (parameter = 'RH_DP') AS am_rh, avg(level) FILTER (parameter = 'PRESS') AS am_press
    FROM weather
    GROUP BY ALL
    HAVING list_has_all(list(DISTINCT parameter), ['WIND', 'TEMP', 'RH_DP', 'PRESS'])
) USING (site_id, date_local)
