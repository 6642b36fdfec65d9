SELECT parameter, state_code, county_code, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
       count(*) AS readings,
       avg(max_value) FILTER (isfinite(max_value)) AS max_value,
       avg(arithmetic_mean) FILTER (isfinite(arithmetic_mean)) AS arithmetic_mean
FROM (
    SELECT parameter,
           try_cast(regexp_extract(COLUMNS('^(state|county)_code$'), '^ *([0-9]{1,9}) *$', 1) AS INTEGER),
           try_cast(regexp_extract(date_local, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE) AS day,
           try_cast(regexp_extract(COLUMNS('^(max_value|arithmetic_mean)$'), '^ *([-+.0-9eE]*[.0-9]) *$', 1) AS DOUBLE)
    FROM (SELECT DISTINCT * FROM daily_pollutant)
)
WHERE state_code IS NOT NULL AND county_code IS NOT NULL AND year(day) >= 1
GROUP BY ALL
