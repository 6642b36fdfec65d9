SELECT *
FROM (
    SELECT parameter, state_code, county_code, year, month, false AS is_forecast, level AS weather_value
    FROM county_months
    WHERE source = 'daily_weather' AND year BETWEEN 2013 AND 2017
    UNION ALL
    SELECT parameter, state_code, county_code, year, month, true, predicted FROM county_holding
)
WHERE parameter IN ('TEMP', 'PRESS', 'WIND', 'RH_DP')
