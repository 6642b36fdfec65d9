SELECT parameter, state_code, year, month, max_value, am_wind, am_temp, am_rh, am_press FROM state_feature_months
