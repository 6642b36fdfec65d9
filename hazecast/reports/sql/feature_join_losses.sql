SELECT parameter, state_code, county_code, year, month,
       array_to_string(
           list_filter(['PRESS', 'RH_DP', 'TEMP', 'WIND'], lambda feed: NOT list_contains(coalesce(feeds, []), feed)),
           ','
       ) AS missing_feeds,
       lost_readings
FROM (
    SELECT parameter, state_code, county_code, year, month, count(*) AS lost_readings FROM county_pollutant GROUP BY ALL
)
LEFT JOIN (
    SELECT state_code, county_code, year, month, list(DISTINCT parameter) AS feeds FROM county_weather GROUP BY ALL
) USING (state_code, county_code, year, month)
WHERE year BETWEEN 1998 AND 2017 AND missing_feeds <> ''
