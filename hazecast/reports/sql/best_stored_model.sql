WITH scores AS (
    SELECT parameter, state_code, county_code, model_name, avg(miss * miss) AS score,
           list_position(['linear', 'forest', 'tree', 'gbt'], model_name) AS preference
    FROM outlook_errors
    WHERE preference IS NOT NULL
    GROUP BY ALL
)
SELECT parameter, state_code, county_code,
       arg_min(model_name, preference) FILTER (is_best) AS model_name,
       arg_min(score, preference) FILTER (is_best) AS mse,
       count(*) AS candidates
FROM (
    SELECT *, score <= (1 + 1e-9) * min(score) OVER (PARTITION BY parameter, state_code, county_code) AS is_best
    FROM scores
)
GROUP BY ALL
