SELECT ticker, ts, open, high, low, close, volume, dividends, stock_splits, capital_gains
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker
                                 ORDER BY ts DESC, open DESC NULLS LAST, high DESC NULLS LAST,
                                          low DESC NULLS LAST, close DESC NULLS LAST,
                                          volume DESC NULLS LAST) AS rn
    FROM price_history
)
WHERE rn = 1
