train AS (
    SELECT ticker, ts, close, date_diff('microsecond', TIMESTAMP '2023-01-01', ts) / 86400e6 AS x
    FROM model_input
    WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2023-10-01'
),
fit_moments AS (
    SELECT ticker, count(*) AS n_train,
           CASE WHEN var_pop(x) <> 0 THEN covar_pop(x, close) / var_pop(x) ELSE 0 END AS slope,
           avg(close) AS my, avg(x) AS mx, min(x) AS x0, min(ts) AS origin
    FROM train
    GROUP BY ticker
),
fits AS (
    SELECT ticker, n_train, slope, my - slope * (mx - x0) AS intercept, origin FROM fit_moments
),
scored AS (
    SELECT t.ts, t.ticker,
           f.intercept + f.slope * date_diff('microsecond', f.origin, t.ts) / 86400e6 AS predicted_close,
           '1.1.2' AS version, 'Linear Regression' AS model, t.close AS actual_close
    FROM model_input t JOIN fits f ON f.ticker = t.ticker
    WHERE t.ts >= TIMESTAMP '2023-10-01'
),
pairs AS (
    SELECT ticker, ts, version, model, predicted_close, actual_close,
           predicted_close - actual_close AS error
    FROM scored
)
