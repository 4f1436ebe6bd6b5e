WITH {model_input}, {aligned}
SELECT ticker, 'QQQ' AS benchmark, count(*) AS n,
       CASE WHEN stddev_samp(close) * stddev_samp(bench_close) > 0
            THEN covar_samp(close, bench_close) / (stddev_samp(close) * stddev_samp(bench_close))
       END AS correlation
FROM aligned
GROUP BY ticker
