SELECT state_code, county_code, year(date_local)::INTEGER AS year,
       count(*) FILTER (computed IS NOT NULL AND aqi IS NOT NULL) AS both_days,
       count(*) FILTER (aqi IS NULL) AS computed_only_days,
       count(*) FILTER (computed IS NULL) AS published_only_days,
       avg(computed - aqi) AS mean_gap, avg(abs(computed - aqi)) AS mean_abs_gap
FROM (SELECT state_code, county_code, date_local, max(sub_index) AS computed FROM indexed_readings GROUP BY ALL)
FULL JOIN published_days USING (state_code, county_code, date_local)
GROUP BY ALL
