WITH {model_input}, {aligned}, {aligned_returns}, {listing}, {industries},
rc AS (
    SELECT ticker, count(ret) AS n,
           CASE WHEN stddev_samp(ret) * stddev_samp(bench_ret) > 0
                THEN covar_samp(ret, bench_ret) / (stddev_samp(ret) * stddev_samp(bench_ret))
           END AS correlation
    FROM pairs
    GROUP BY ticker
),
sig AS (
    SELECT ticker, correlation,
           coalesce(abs(CASE WHEN n > 2 AND abs(correlation) <> 1
                             THEN correlation * sqrt((n - 2) / (1 - correlation * correlation)) END) >= 1.96
                    OR (abs(correlation) = 1 AND n > 2), false) AS significant
    FROM rc
    WHERE correlation IS NOT NULL
)
SELECT i.industry, count(*) AS n_tickers, avg(s.correlation) AS mean_correlation,
       count(*) FILTER (WHERE s.significant) AS n_significant
FROM sig s JOIN industries i ON i.symbol = s.ticker
WHERE i.industry IS NOT NULL AND i.industry <> 'N/A'
GROUP BY i.industry
