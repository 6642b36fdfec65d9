SELECT parameter, site_id, poc, date_local, concentration,
       base + slope * (greatest(concentration, 0) - low) AS sub_index
FROM (
    SELECT *, try_cast(regexp_extract(max_value, '^ *([-+.0-9eE]*[.0-9]) *$', 1) AS DOUBLE) AS number,
           if(isfinite(number), number, NULL) AS concentration
    FROM daily_pollutant
)
LEFT JOIN index_segments ON pollutant_code = parameter AND greatest(concentration, 0) >= low AND concentration < high
