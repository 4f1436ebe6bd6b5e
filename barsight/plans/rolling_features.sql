WITH {model_input}, {labels}
SELECT ticker, ts, target,
       close / nullif(CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) = 2 THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) END, 0) AS close_ratio_2,
       volume / nullif(CASE WHEN count(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) = 2 THEN avg(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) END, 0) AS volume_ratio_2,
       CASE WHEN count(target) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) = 2 THEN CAST(sum(target) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS BIGINT) END AS trend_2,
       close / nullif(CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END, 0) AS close_ratio_5,
       volume / nullif(CASE WHEN count(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END, 0) AS volume_ratio_5,
       CASE WHEN count(target) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5 THEN CAST(sum(target) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS BIGINT) END AS trend_5,
       close / nullif(CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) = 60 THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END, 0) AS close_ratio_60,
       volume / nullif(CASE WHEN count(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) = 60 THEN avg(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END, 0) AS volume_ratio_60,
       CASE WHEN count(target) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) = 60 THEN CAST(sum(target) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS BIGINT) END AS trend_60,
       close / nullif(CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) = 250 THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) END, 0) AS close_ratio_250,
       volume / nullif(CASE WHEN count(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) = 250 THEN avg(volume) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) END, 0) AS volume_ratio_250,
       CASE WHEN count(target) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) = 250 THEN CAST(sum(target) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) AS BIGINT) END AS trend_250
FROM labels
