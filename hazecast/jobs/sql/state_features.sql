SELECT * FROM state_feature_months WHERE year BETWEEN 1998 AND 2017
