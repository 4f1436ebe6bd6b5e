WITH {model_input}, {labels}
SELECT ticker, CAST(floor((r - 2500) / 250.0) AS INTEGER) AS fold,
       CAST(min(r) AS BIGINT) AS n_train, count(*) AS n_test,
       min(first_ts) AS train_first_ts, arg_min(prev_ts, r) AS train_last_ts,
       min(ts) AS test_first_ts, max(ts) AS test_last_ts
FROM pos
WHERE r >= 2500
GROUP BY ticker, floor((r - 2500) / 250.0)
