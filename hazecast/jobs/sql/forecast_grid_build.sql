WITH counties AS (
    SELECT DISTINCT state_code, county_code FROM county_months WHERE year BETWEEN 1998 AND 2017
)
SELECT state_code, county_code, year, month, supplied.month IS NOT NULL AS in_grid
FROM (SELECT *, 2018 AS year, unnest(range(1, 13))::INTEGER AS month FROM counties)
LEFT JOIN county_grid_months AS supplied USING (state_code, county_code, year, month)
