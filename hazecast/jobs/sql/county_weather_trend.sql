SELECT parameter, state_code, county_code, f.year, month, level AS observed, predicted,
       if(abs(predicted - level) <= 1e-9, 0, predicted - level) AS diff
FROM county_holding AS f
JOIN county_months AS o USING (parameter, state_code, county_code, month)
WHERE source = 'daily_weather' AND o.year = 2016 AND parameter IN ('TEMP', 'PRESS', 'WIND', 'RH_DP')
