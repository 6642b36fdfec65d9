SELECT parameter, state_code, county_code,
       min(make_date(year, month, 1)) AS first_month, max(make_date(year, month, 1)) AS last_month,
       count(*) AS months, coalesce(max(gap), 0)::INTEGER AS longest_gap, count(listed) > 0 AS on_grid
FROM (
    SELECT *,
           month_no - 1 - lag(month_no) OVER (PARTITION BY parameter, state_code, county_code ORDER BY month_no) AS gap
    FROM county_months
    WHERE level IS NOT NULL AND year BETWEEN 1998 AND 2017
)
LEFT JOIN (SELECT DISTINCT state_code, county_code, true AS listed FROM county_grid_months)
    USING (state_code, county_code)
GROUP BY ALL
