WITH {model_input}, {aligned}, {aligned_returns}
SELECT ticker, count(ret) AS n,
       CASE WHEN stddev_samp(ret) * stddev_samp(bench_ret) > 0
            THEN covar_samp(ret, bench_ret) / (stddev_samp(ret) * stddev_samp(bench_ret))
       END AS correlation
FROM pairs
GROUP BY ticker
