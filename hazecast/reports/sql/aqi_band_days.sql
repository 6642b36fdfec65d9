SELECT state_code, county_code, year(date_local)::INTEGER AS year, count(*) AS reported_days,
       count(*) FILTER (aqi < 51) AS good_days,
       count(*) FILTER (aqi >= 51 AND aqi < 101) AS moderate_days,
       count(*) FILTER (aqi >= 101 AND aqi < 151) AS sensitive_days,
       count(*) FILTER (aqi >= 151 AND aqi < 201) AS unhealthy_days,
       count(*) FILTER (aqi >= 201 AND aqi < 301) AS very_unhealthy_days,
       count(*) FILTER (aqi >= 301) AS hazardous_days,
       median(aqi) AS median_aqi, max(aqi) AS max_aqi
FROM published_days
GROUP BY ALL
