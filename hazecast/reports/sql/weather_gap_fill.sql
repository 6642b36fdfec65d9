WITH observed AS (SELECT * FROM county_months WHERE source = 'daily_weather' AND level IS NOT NULL),
calendar AS (
    SELECT parameter, state_code, county_code, unnest(range(min(month_no), max(month_no) + 1))::INTEGER AS month_no
    FROM observed
    GROUP BY parameter, state_code, county_code
)
SELECT parameter, state_code, county_code, c.month_no // 12 AS year, c.month_no % 12 + 1 AS month,
       a.level + (b.level - a.level) * (c.month_no - a.month_no) / greatest(b.month_no - a.month_no, 1)
           AS weather_value,
       c.month_no > a.month_no AS is_filled
FROM calendar AS c
ASOF JOIN observed AS a USING (parameter, state_code, county_code, month_no)
ASOF JOIN (SELECT parameter AS feed, state_code AS state, county_code AS county, month_no, level FROM observed) AS b
    ON feed = parameter AND state = state_code AND county = county_code AND c.month_no <= b.month_no
