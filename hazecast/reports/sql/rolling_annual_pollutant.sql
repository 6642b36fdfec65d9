SELECT parameter, state_code, county_code, m.year, m.month, m.level AS monthly_level,
       count(*) AS span_months, avg(span.level) AS annual_level, max(span.level) AS annual_peak
FROM county_months AS m
JOIN county_months AS span USING (source, parameter, state_code, county_code)
WHERE source = 'daily_pollutant' AND m.level + span.level IS NOT NULL AND m.month_no - span.month_no BETWEEN 0 AND 11
GROUP BY ALL
