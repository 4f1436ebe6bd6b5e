WITH {model_input},
rets AS (
    SELECT ticker, ts, close,
           CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY ts) <> 0
                THEN close / lag(close) OVER (PARTITION BY ticker ORDER BY ts) - 1 END AS ret
    FROM model_input
),
per_ticker AS (
    SELECT ticker, count(ret) AS n_returns, stddev_samp(ret) AS return_volatility,
           CASE WHEN avg(close) <> 0 THEN stddev_samp(close) / avg(close) END AS cv
    FROM rets
    GROUP BY ticker
)
SELECT ticker, n_returns, return_volatility, cv,
       CAST(row_number() OVER (ORDER BY return_volatility ASC NULLS LAST, ticker) AS INTEGER) AS stability_rank
FROM per_ticker
