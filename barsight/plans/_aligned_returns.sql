lagged AS (
    SELECT ticker, ts, close, bench_close,
           lag(close) OVER (PARTITION BY ticker ORDER BY ts) AS prev,
           lag(bench_close) OVER (PARTITION BY ticker ORDER BY ts) AS prev_bench
    FROM aligned
),
pairs AS (
    SELECT ticker, ts,
           CASE WHEN prev <> 0 AND prev_bench <> 0 THEN close / prev - 1 END AS ret,
           CASE WHEN prev <> 0 AND prev_bench <> 0 THEN bench_close / prev_bench - 1 END AS bench_ret
    FROM lagged
)
