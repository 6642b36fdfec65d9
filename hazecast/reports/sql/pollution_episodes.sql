WITH starts AS (
    SELECT *, lag(date_local) OVER (PARTITION BY state_code, county_code ORDER BY date_local)
                  IS DISTINCT FROM date_local - 1 AS is_start
    FROM published_days
    WHERE aqi >= 101
)
SELECT state_code, county_code, min(date_local) AS start_date, max(date_local) AS end_date,
       count(*) AS episode_days, max(aqi) AS peak_aqi, avg(aqi) AS mean_aqi
FROM (
    SELECT *, sum(is_start::INTEGER) OVER (PARTITION BY state_code, county_code ORDER BY date_local) AS episode
    FROM starts
)
GROUP BY state_code, county_code, episode
