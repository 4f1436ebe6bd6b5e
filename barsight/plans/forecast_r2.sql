WITH {model_input}, {trend_scored}
SELECT ticker, version, model, count(*) AS n_test,
       1 - sum(error * error) / nullif(var_pop(actual_close) * count(*), 0) AS r2
FROM pairs
GROUP BY ticker, version, model
