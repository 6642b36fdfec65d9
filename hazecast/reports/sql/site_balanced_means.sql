SELECT parameter, state_code, year, month, avg(max_value) AS reading_mean,
       sum(max_value / day_readings / site_dates) / count(DISTINCT site_id) AS balanced_mean,
       count(DISTINCT site_id) AS sites, max(site_readings) / count(*) AS top_site_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY parameter, state_code, site_id, date_local) AS day_readings,
           count(DISTINCT date_local) OVER site_month AS site_dates, count(*) OVER site_month AS site_readings
    FROM state_pollutant
    WHERE max_value IS NOT NULL
    WINDOW site_month AS (PARTITION BY parameter, state_code, site_id, year, month)
)
GROUP BY ALL
