WITH weights AS (
    SELECT parameter, state_code, county_code, count(max_value) AS readings
    FROM county_pollutant
    WHERE year = 2017
    GROUP BY ALL
),
counties AS (
    SELECT parameter, state_code, county_code, year, month, greatest(c.predicted, 0) AS predicted,
           coalesce(readings, 0) AS weight, if(s.predicted < 0, 0, s.predicted) AS state_predicted
    FROM county_holding AS c
    LEFT JOIN weights USING (parameter, state_code, county_code)
    LEFT JOIN state_holding AS s USING (parameter, state_code, year, month)
    WHERE c.predicted IS NOT NULL AND parameter IN (SELECT parameter FROM index_knots)
)
SELECT *,
       sum(predicted * weight) OVER state_month / nullif(sum(weight) OVER state_month, 0) AS county_mean,
       if(state_predicted IS NOT NULL AND county_mean > 0, predicted * state_predicted / county_mean, predicted)
           AS reconciled
FROM counties
WINDOW state_month AS (PARTITION BY parameter, state_code, year, month)
