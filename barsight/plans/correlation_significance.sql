WITH {model_input}, {aligned}, {aligned_returns},
rc AS (
    SELECT ticker, count(ret) AS n,
           CASE WHEN stddev_samp(ret) * stddev_samp(bench_ret) > 0
                THEN covar_samp(ret, bench_ret) / (stddev_samp(ret) * stddev_samp(bench_ret))
           END AS correlation
    FROM pairs
    GROUP BY ticker
),
t AS (
    SELECT ticker, n, correlation,
           CASE WHEN correlation IS NOT NULL AND n > 2 AND abs(correlation) <> 1
                THEN correlation * sqrt((n - 2) / (1 - correlation * correlation)) END AS t_stat
    FROM rc
)
SELECT ticker, n, correlation, t_stat,
       coalesce(abs(t_stat) >= 1.96 OR (abs(correlation) = 1 AND n > 2), false) AS significant
FROM t
