WITH {listing},
stored AS (SELECT ticker, min(ts) AS first_ts, max(ts) AS last_ts FROM price_history GROUP BY ticker)
SELECT coalesce(l.symbol, s.ticker) AS symbol, l.symbol IS NOT NULL AS listed, s.ticker IS NOT NULL AS stored,
       l.test_issue, s.first_ts, s.last_ts
FROM listing l FULL OUTER JOIN stored s ON l.symbol = s.ticker
