WITH {model_input}, {listing}, {industries},
rets AS (
    SELECT ticker, ts,
           CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY ts) <> 0
                THEN close / lag(close) OVER (PARTITION BY ticker ORDER BY ts) - 1 END AS ret
    FROM model_input
)
SELECT i.industry, r.ts, avg(r.ret) AS mean_return, count(*) AS n_tickers
FROM rets r JOIN industries i ON i.symbol = r.ticker
WHERE r.ret IS NOT NULL AND i.industry IS NOT NULL AND i.industry <> 'N/A'
GROUP BY i.industry, r.ts
