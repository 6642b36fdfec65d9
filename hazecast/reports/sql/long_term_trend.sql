WITH levels AS (
    SELECT *, count(*) OVER (PARTITION BY parameter, state_code, county_code) AS months
    FROM county_months
    WHERE level IS NOT NULL AND (source = 'daily_pollutant' OR parameter = 'TEMP')
)
SELECT parameter, state_code, county_code, months, count(*) AS pairs,
       if(abs(median(slope)) <= 1e-9, 0, median(slope)) AS slope_per_year
FROM (
    SELECT parameter, state_code, county_code, a.months, (b.level - a.level) / (b.year - a.year) AS slope
    FROM levels AS a
    JOIN levels AS b USING (parameter, state_code, county_code, month)
    WHERE b.year > a.year
)
GROUP BY ALL
