SELECT state_code, year, month, observed, global_aqi,
       if(abs(global_aqi - observed) <= 1e-9, 0, global_aqi - observed) AS diff
FROM (
    SELECT state_code, year, month, coalesce(max(sub_index), 0) AS global_aqi FROM state_pollutant_outlook GROUP BY ALL
)
JOIN (SELECT state_code, month, avg(aqi) AS observed FROM published WHERE year = 2016 GROUP BY ALL)
    USING (state_code, month)
