WITH {incoming},
inc AS (SELECT ticker, max(ts) AS incoming_last FROM incoming GROUP BY ticker),
marks AS (SELECT ticker, max(ts) AS stored_last FROM price_history GROUP BY ticker)
SELECT i.ticker, m.stored_last, i.incoming_last,
       (m.stored_last IS NULL OR m.stored_last <> i.incoming_last) AS changed
FROM inc i LEFT JOIN marks m ON m.ticker = i.ticker
