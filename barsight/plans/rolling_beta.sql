WITH {model_input}, {aligned}, {aligned_returns},
present AS (
    SELECT ticker, ts, ret, bench_ret FROM pairs WHERE ret IS NOT NULL AND bench_ret IS NOT NULL
),
windowed AS (
    SELECT ticker, ts,
           count(*) OVER w AS n,
           covar_samp(ret, bench_ret) OVER w AS cov,
           var_samp(bench_ret) OVER w AS var,
           avg(bench_ret * bench_ret) OVER w AS square_y,
           var_pop(bench_ret) OVER w AS var_pop_y
    FROM present
    WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
)
SELECT ticker, ts, CASE WHEN n = 250 AND var_pop_y > 1e-10 * square_y THEN cov / var END AS beta
FROM windowed
