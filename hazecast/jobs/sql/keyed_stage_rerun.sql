WITH first_load AS (
    SELECT parameter, state_code, year, month, if(isfinite(predicted), greatest(predicted, 0), 0) AS level
    FROM state_outlooks
    WHERE issued_at < '2017-12-18' AND state_code IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    QUALIFY write_id = max(write_id) OVER (PARTITION BY parameter, state_code, year, month)
),
first_run AS (
    SELECT state_code, year, month, coalesce(max(base + slope * (level - low)), 0) AS previous_aqi
    FROM first_load
    JOIN index_segments ON pollutant_code = parameter AND level >= low AND level < high
    FULL JOIN state_grid_months USING (state_code, year, month)
    GROUP BY ALL
)
SELECT state_code, year, month,
       coalesce(max(sub_index) FILTER (parameter = '44201'), 0) AS aqi_44201,
       coalesce(max(sub_index) FILTER (parameter = '42401'), 0) AS aqi_42401,
       coalesce(max(sub_index) FILTER (parameter = '42101'), 0) AS aqi_42101,
       coalesce(max(sub_index) FILTER (parameter = '42602'), 0) AS aqi_42602,
       coalesce(max(sub_index) FILTER (parameter = '88502'), 0) AS aqi_88502,
       coalesce(max(sub_index) FILTER (parameter = '88101'), 0) AS aqi_88101,
       coalesce(max(sub_index), 0) AS global_aqi,
       previous_aqi
FROM state_pollutant_outlook
LEFT JOIN first_run USING (state_code, year, month)
GROUP BY ALL
