SELECT parameter, site_id, poc, year, count(DISTINCT date_local) AS sampled_days,
       greatest(max(gap), 0)::INTEGER AS longest_gap, avg(observation_percent) AS mean_percent,
       first(site_name ORDER BY date_local DESC, site_name DESC) FILTER (site_name IS NOT NULL) AS site_name
FROM (
    SELECT *, date_local - lag(date_local) OVER (PARTITION BY parameter, site_id, poc, year ORDER BY date_local) - 1
                  AS gap
    FROM pollutant
)
GROUP BY ALL
