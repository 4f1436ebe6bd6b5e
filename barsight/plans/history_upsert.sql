WITH {incoming},
stacked AS (
    SELECT ticker, ts, open, high, low, close, volume, dividends, stock_splits, capital_gains, 1 AS side
    FROM price_history
    UNION ALL
    SELECT ticker, ts, open, high, low, close, volume, dividends, stock_splits, capital_gains, 0 AS side
    FROM incoming
)
SELECT ticker, ts, open, high, low, close, volume, dividends, stock_splits, capital_gains
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, ts
                                 ORDER BY side, open DESC NULLS LAST, high DESC NULLS LAST,
                                          low DESC NULLS LAST, close DESC NULLS LAST,
                                          volume DESC NULLS LAST) AS rn
    FROM stacked
)
WHERE rn = 1
