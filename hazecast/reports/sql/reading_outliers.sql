WITH centred AS (
    SELECT *, median(max_value) OVER (PARTITION BY parameter, site_id, month) AS group_median
    FROM pollutant
    WHERE max_value IS NOT NULL
),
scaled AS (
    SELECT *, median(abs(max_value - group_median)) OVER (PARTITION BY parameter, site_id, month) AS group_mad
    FROM centred
)
SELECT parameter, site_id, poc, date_local, max_value, group_median, group_mad,
       0.6745 * (max_value - group_median) / group_mad AS score
FROM scaled
WHERE group_mad > 0 AND abs(score) > 3.5
