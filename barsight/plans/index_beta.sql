WITH {model_input}, {aligned}, {aligned_returns}
SELECT ticker, count(ret) AS n,
       CASE WHEN var_samp(bench_ret) > 0 THEN covar_samp(ret, bench_ret) / var_samp(bench_ret) END AS beta
FROM pairs
GROUP BY ticker
