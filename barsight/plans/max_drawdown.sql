WITH {model_input},
running AS (
    SELECT ticker, ts, close,
           max(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_close
    FROM model_input
),
drawdowns AS (
    SELECT *, CASE WHEN peak_close <> 0 THEN close / peak_close - 1 END AS drawdown FROM running
)
SELECT ticker, drawdown AS max_drawdown, peak_close, ts AS trough_ts, close AS trough_close
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY drawdown, ts) AS rn
    FROM drawdowns WHERE drawdown IS NOT NULL
)
WHERE rn = 1
