SELECT parameter, state_code, year, month, observed, predicted,
       if(abs(predicted - observed) <= 1e-9, 0, predicted - observed) AS diff
FROM state_holding
JOIN (SELECT parameter, state_code, month, avg(level) AS observed FROM state_weather WHERE year = 2016 GROUP BY ALL)
    USING (parameter, state_code, month)
WHERE parameter IN ('TEMP', 'PRESS', 'WIND', 'RH_DP')
