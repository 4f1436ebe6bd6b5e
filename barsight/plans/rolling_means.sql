WITH {model_input}
SELECT ticker, ts, CAST(period AS INTEGER) AS period, mean_close, mean_volume FROM (
SELECT ticker, ts, 2 AS period,
       CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) = 2 THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) END AS mean_close,
       CASE WHEN count(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) = 2 THEN avg(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) END AS mean_volume
FROM model_input
UNION ALL
SELECT ticker, ts, 5 AS period,
       CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS mean_close,
       CASE WHEN count(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS mean_volume
FROM model_input
UNION ALL
SELECT ticker, ts, 60 AS period,
       CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) = 60 THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS mean_close,
       CASE WHEN count(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) = 60 THEN avg(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS mean_volume
FROM model_input
UNION ALL
SELECT ticker, ts, 250 AS period,
       CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) = 250 THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) END AS mean_close,
       CASE WHEN count(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) = 250 THEN avg(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) END AS mean_volume
FROM model_input
)
