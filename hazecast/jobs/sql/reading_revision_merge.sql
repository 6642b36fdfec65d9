SELECT parameter, site_id, poc, date_local, max_value, arithmetic_mean, received_at
FROM pollutant
QUALIFY row_number() OVER (
    PARTITION BY parameter, site_id, poc, date_local
    ORDER BY received_at DESC, max_value DESC NULLS LAST, arithmetic_mean DESC NULLS LAST
) = 1
