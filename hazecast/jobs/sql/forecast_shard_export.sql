SELECT parameter, state_code, county_code, year, month, predicted,
       ((dense_rank() OVER (PARTITION BY parameter ORDER BY state_code, county_code) - 1) // 15)::INTEGER AS shard
FROM county_pollutant_outlook
WHERE parameter IS NOT NULL
