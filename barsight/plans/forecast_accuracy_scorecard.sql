WITH {model_input}, {trend_scored}
SELECT ticker, version, model, count(*) AS n_test,
       1 - avg(abs(error) / abs(actual_close)) AS accuracy,
       1 - avg(abs(error) / abs(actual_close)) >= 0.70 AS meets_goal
FROM pairs
WHERE actual_close <> 0
GROUP BY ticker, version, model
