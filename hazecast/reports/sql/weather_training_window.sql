SELECT parameter, state_code, county_code, year, month,
       row_number() OVER (PARTITION BY parameter, state_code, county_code ORDER BY month_no)::INTEGER AS position,
       level AS label, trunc(round(level, 6)) AS whole_label
FROM county_months
WHERE source = 'daily_weather'
QUALIFY position <= 60
