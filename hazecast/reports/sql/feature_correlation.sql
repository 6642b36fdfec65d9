SELECT parameter, state_code, county_code, feature, count(*) AS training_months,
       CASE
           WHEN max(x) - min(x) < 1e-9 OR max(max_value) - min(max_value) < 1e-9 THEN NULL
           WHEN abs(corr(x, max_value)) <= 1e-9 THEN 0
           ELSE corr(x, max_value)
       END AS correlation
FROM (
    SELECT *, unnest(['month', 'year', 'am_temp', 'am_press', 'am_wind', 'am_rh']) AS feature,
           unnest([month, year, am_temp, am_press, am_wind, am_rh]) AS x
    FROM county_feature_months
    WHERE year BETWEEN 1998 AND 2017 AND max_value + am_temp + am_press + am_wind + am_rh IS NOT NULL
)
GROUP BY ALL
