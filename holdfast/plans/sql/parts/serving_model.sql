models AS (SELECT * FROM model_bundles WHERE model_name = 'gradient_boosting')
