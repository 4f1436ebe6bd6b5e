WITH {model_input}, {aligned},
coefficients AS (
    SELECT ticker, count(*) AS n,
           CASE WHEN stddev_samp(close) * stddev_samp(bench_close) > 0
                THEN covar_samp(close, bench_close) / (stddev_samp(close) * stddev_samp(bench_close))
           END AS correlation
    FROM aligned
    GROUP BY ticker
)
SELECT CAST(row_number() OVER (ORDER BY correlation DESC, ticker) AS INTEGER) AS rank, ticker, n, correlation
FROM coefficients
WHERE correlation IS NOT NULL
ORDER BY correlation DESC, ticker
LIMIT 10
