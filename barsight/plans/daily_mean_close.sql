SELECT ticker, ts, avg(close) AS mean_close
FROM price_history
WHERE close IS NOT NULL
GROUP BY ticker, ts
