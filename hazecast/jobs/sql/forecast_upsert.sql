SELECT parameter, state_code, county_code, year, month, write_id, model_name, predicted FROM county_holding
