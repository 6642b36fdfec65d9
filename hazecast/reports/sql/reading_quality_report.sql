SELECT source, parameter, count(*) AS row_count,
       count(*) - count(state_code) AS bad_state,
       count(*) - count(county_code) AS bad_county,
       count(*) - count(*) FILTER (year(date_local) >= 1) AS bad_date,
       count(*) - count(arithmetic_mean) AS missing_mean,
       count(*) FILTER (arithmetic_mean < 0) AS negative_mean,
       count(*) FILTER (year(date_local) >= 1 AND received_at::DATE - date_local > 365) AS late_rows,
       count(*) - any_value(distinct_rows) AS repeated_rows
FROM typed
JOIN (SELECT source, parameter, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM delivered) GROUP BY ALL)
    USING (source, parameter)
GROUP BY ALL
