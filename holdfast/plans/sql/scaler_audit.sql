WITH $split_rows,
customers AS (SELECT row_id AS id, * FROM split_rows),
$feature_values,
means AS (
    SELECT feature_name, scaler_mean AS stored_mean, avg(value) FILTER (split_name = 'train') AS train_mean,
        avg(value) AS full_mean
    FROM feature_values JOIN customers USING (id) WHERE is_scaled GROUP BY feature_name, scaler_mean
)
SELECT *, CASE WHEN abs(scaler_mean - train_mean) < 0.001
               THEN if(abs(scaler_mean - full_mean) < 0.001, 'inconclusive', 'train_only')
               ELSE if(abs(scaler_mean - full_mean) < 0.001, 'fit_on_full', 'mismatch') END AS status
FROM (
    SELECT unnest(['stored', 'fitted']) AS scaler_name, feature_name, unnest([stored_mean, train_mean]) AS scaler_mean,
        train_mean, full_mean
    FROM means)
