SELECT ticker, max(ts) AS last_ts, count(*) AS n_rows FROM price_history GROUP BY ticker
