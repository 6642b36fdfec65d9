SELECT state_code, county_code, year, month,
       coalesce(max(predicted) FILTER (parameter = '44201'), 0) AS max_value_pred_44201,
       coalesce(max(predicted) FILTER (parameter = '42401'), 0) AS max_value_pred_42401,
       coalesce(max(predicted) FILTER (parameter = '42101'), 0) AS max_value_pred_42101,
       coalesce(max(predicted) FILTER (parameter = '42602'), 0) AS max_value_pred_42602,
       coalesce(max(predicted) FILTER (parameter = '88502'), 0) AS max_value_pred_88502,
       coalesce(max(predicted) FILTER (parameter = '88101'), 0) AS max_value_pred_88101
FROM county_pollutant_outlook
GROUP BY ALL
