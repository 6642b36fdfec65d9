SELECT state_code, county_code, year, month,
       coalesce(max(predicted) FILTER (parameter = 'TEMP'), 0) AS am_temp,
       coalesce(max(predicted) FILTER (parameter = 'PRESS'), 0) AS am_press,
       coalesce(max(predicted) FILTER (parameter = 'WIND'), 0) AS am_wind,
       coalesce(max(predicted) FILTER (parameter = 'RH_DP'), 0) AS am_rh,
       count(supplied.month) > 0 AS in_grid,
       (4 - count(predicted))::INTEGER AS filled_feeds
FROM (SELECT * FROM county_holding WHERE parameter IN ('TEMP', 'PRESS', 'WIND', 'RH_DP'))
FULL JOIN county_grid_months AS supplied USING (state_code, county_code, year, month)
GROUP BY ALL
