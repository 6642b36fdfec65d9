SELECT parameter, state_code, site_id, date_local, f.year AS forecast_year,
       level AS observed, predicted, predicted - level AS diff
FROM state_weather AS r
JOIN state_holding AS f USING (parameter, state_code, month)
WHERE r.year = 2016 AND parameter IN ('PRESS', 'RH_DP', 'WIND')
