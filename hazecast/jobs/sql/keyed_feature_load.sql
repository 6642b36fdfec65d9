SELECT * FROM state_feature_months WHERE year BETWEEN 2013 AND 2017
