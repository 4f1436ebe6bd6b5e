labels AS (
    SELECT ticker, ts, open, high, low, close, volume, next_close,
           CAST(CASE WHEN next_close > close THEN 1 ELSE 0 END AS INTEGER) AS target
    FROM (SELECT *, lead(close) OVER (PARTITION BY ticker ORDER BY ts) AS next_close FROM model_input)
),
complete AS (
    SELECT * FROM labels
    WHERE next_close IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
      AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
),
pos AS (
    SELECT ticker, ts, target,
           row_number() OVER (PARTITION BY ticker ORDER BY ts) - 1 AS r,
           count(*) OVER (PARTITION BY ticker) AS n,
           lag(ts) OVER (PARTITION BY ticker ORDER BY ts) AS prev_ts,
           min(ts) OVER (PARTITION BY ticker) AS first_ts
    FROM complete
)
