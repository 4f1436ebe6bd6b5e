WITH {model_input}, {listing}, {sectors},
rets AS (
    SELECT ticker, ts,
           CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY ts) <> 0
                THEN close / lag(close) OVER (PARTITION BY ticker ORDER BY ts) - 1 END AS ret
    FROM model_input
)
SELECT i.sector, r.ts, avg(r.ret) AS mean_return, count(*) AS n_tickers
FROM rets r JOIN sectors i ON i.symbol = r.ticker
WHERE r.ret IS NOT NULL AND i.sector IS NOT NULL AND i.sector <> 'N/A'
GROUP BY i.sector, r.ts
