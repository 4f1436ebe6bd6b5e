WITH {model_input}, {aligned}, {aligned_returns},
present AS (
    SELECT ticker, ts, ret, bench_ret FROM pairs WHERE ret IS NOT NULL AND bench_ret IS NOT NULL
),
windowed AS (
    SELECT ticker, ts,
           count(*) OVER w AS n,
           covar_pop(ret, bench_ret) OVER w AS cov,
           var_pop(ret) OVER w AS var_x,
           var_pop(bench_ret) OVER w AS var_y,
           avg(ret * ret) OVER w AS square_x,
           avg(bench_ret * bench_ret) OVER w AS square_y
    FROM present
    WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
)
SELECT ticker, ts,
       CASE WHEN n = 250 AND var_x > 1e-10 * square_x AND var_y > 1e-10 * square_y
            THEN greatest(-1.0, least(1.0, cov / sqrt(var_x * var_y))) END AS correlation
FROM windowed
