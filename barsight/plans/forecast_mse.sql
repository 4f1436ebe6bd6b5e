WITH {model_input}, {trend_scored}
SELECT ticker, version, model, count(*) AS n_test, avg(error * error) AS mse
FROM pairs
GROUP BY ticker, version, model
