aligned AS (
    SELECT t.ticker, t.ts, t.close, b.close AS bench_close
    FROM model_input t
    JOIN model_input b ON b.ticker = 'QQQ' AND b.ts = t.ts
    WHERE t.ticker <> 'QQQ'
)
