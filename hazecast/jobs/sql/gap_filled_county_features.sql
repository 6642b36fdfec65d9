WITH weather_months AS (
    SELECT parameter AS feed, state_code, county_code, month_no, level FROM county_months WHERE source = 'daily_weather'
),
observed AS (
    SELECT *, lead(month_no) OVER in_time AS next_no, lead(level) OVER in_time AS next_level
    FROM weather_months
    WHERE level IS NOT NULL
    WINDOW in_time AS (PARTITION BY feed, state_code, county_code ORDER BY month_no)
),
gaps AS (
    SELECT feed, state_code, county_code, gap_no AS month_no,
           level + (next_level - level) * (gap_no - o.month_no) / (next_no - o.month_no) AS filling
    FROM (SELECT *, unnest(range(month_no + 1, next_no)) AS gap_no FROM observed) AS o
),
estimates AS (
    SELECT feed, state_code, county_code, month_no // 12 AS year, month_no % 12 + 1 AS month,
           filling, coalesce(level, filling) AS estimate
    FROM weather_months FULL JOIN gaps USING (feed, state_code, county_code, month_no)
),
pollutant_months AS (
    SELECT parameter, state_code, county_code, year, month,
           avg(observation_count) AS observation_count, avg(observation_percent) AS observation_percent,
           avg(max_value) AS max_value, avg(max_hour) AS max_hour, avg(arithmetic_mean) AS arithmetic_mean
    FROM county_pollutant
    WHERE year BETWEEN 1998 AND 2017
    GROUP BY ALL
)
SELECT p.*,
       max(estimate) FILTER (feed = 'WIND') AS am_wind, max(estimate) FILTER (feed = 'TEMP') AS am_temp,
       max(estimate) FILTER (feed = 'RH_DP') AS am_rh, max(estimate) FILTER (feed = 'PRESS') AS am_press,
       count(filling)::INTEGER AS filled_feeds
FROM pollutant_months AS p
JOIN estimates USING (state_code, county_code, year, month)
WHERE feed IN ('TEMP', 'PRESS', 'WIND', 'RH_DP')
GROUP BY ALL
HAVING count(*) = 4
