SELECT parameter, model_name, state_code, count(*) AS scored_months,
       avg(miss * miss) AS mse, avg(abs(miss)) AS mae, avg(miss) AS bias
FROM outlook_errors
GROUP BY ALL
