WITH with_close AS (SELECT DISTINCT ticker, ts FROM price_history WHERE close IS NOT NULL),
calendar AS (SELECT DISTINCT ts FROM with_close WHERE ticker = 'QQQ'),
spans AS (
    SELECT ticker, min(ts) AS first_ts, max(ts) AS last_ts
    FROM with_close WHERE ticker <> 'QQQ' GROUP BY ticker
)
SELECT s.ticker, c.ts
FROM spans s JOIN calendar c ON c.ts >= s.first_ts AND c.ts <= s.last_ts
WHERE NOT EXISTS (SELECT 1 FROM with_close w WHERE w.ticker = s.ticker AND w.ts = c.ts)
