SELECT * FROM county_feature_months WHERE state_code = 6 AND year BETWEEN 1998 AND 2017
