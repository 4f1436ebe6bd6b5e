WITH {model_input}, {versioned},
per_version AS (
    SELECT ticker, version, count(*) AS n_test,
           avg((predicted_close - actual_close) * (predicted_close - actual_close)) AS mse,
           1 - avg(CASE WHEN actual_close <> 0
                        THEN abs(predicted_close - actual_close) / abs(actual_close) END) AS accuracy
    FROM versioned
    GROUP BY ticker, version
)
SELECT ticker, version, n_test, mse, accuracy,
       row_number() OVER (PARTITION BY ticker ORDER BY mse ASC NULLS LAST, version) = 1 AS best
FROM per_version
