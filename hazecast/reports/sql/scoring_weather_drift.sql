WITH feeds (feed, feature) AS (
    VALUES ('TEMP', 'am_temp'), ('PRESS', 'am_press'), ('WIND', 'am_wind'), ('RH_DP', 'am_rh')
),
known AS (
    SELECT parameter, state_code, county_code, month, feature, value
    FROM (
        FROM county_feature_months
        WHERE year BETWEEN 1998 AND 2017 AND max_value + am_temp + am_press + am_wind + am_rh IS NOT NULL
    ) UNPIVOT (value FOR feature IN (am_temp, am_press, am_wind, am_rh))
),
outlooks AS (
    SELECT state_code, county_code, year, month, feature, predicted FROM county_holding JOIN feeds ON feed = parameter
),
scored AS (FROM county_grid_months UNION SELECT state_code, county_code, year, month FROM outlooks)
SELECT parameter, state_code, county_code, feature, train_min, train_max,
       count(*) AS scored_months,
       count(*) FILTER (predicted IS NULL) AS filled_months,
       count(*) FILTER (predicted < train_min - 1e-9 OR predicted > train_max + 1e-9) AS outside_months,
       avg(predicted - usual) AS mean_shift
FROM (SELECT * EXCLUDE (month, value), min(value) AS train_min, max(value) AS train_max FROM known GROUP BY ALL)
JOIN scored USING (state_code, county_code)
LEFT JOIN outlooks USING (state_code, county_code, year, month, feature)
LEFT JOIN (SELECT * EXCLUDE (value), avg(value) AS usual FROM known GROUP BY ALL)
    USING (parameter, state_code, county_code, month, feature)
GROUP BY ALL
