SELECT min(ts) AS min_ts, max(ts) AS max_ts
FROM price_history
WHERE ts >= TIMESTAMP '2012-01-01'
