parsed AS (
    SELECT symbol AS ticker,
           try_cast(nullif(regexp_extract(bar_date, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})([+-]\d{2}:\d{2})$', 1), '') AS TIMESTAMP) AS ts,
           CASE WHEN (open::VARCHAR LIKE '%nan') THEN NULL ELSE open END AS open,
           CASE WHEN (high::VARCHAR LIKE '%nan') THEN NULL ELSE high END AS high,
           CASE WHEN (low::VARCHAR LIKE '%nan') THEN NULL ELSE low END AS low,
           CASE WHEN (close::VARCHAR LIKE '%nan') THEN NULL ELSE close END AS close,
           volume,
           CASE WHEN (dividends::VARCHAR LIKE '%nan') THEN NULL ELSE dividends END AS dividends,
           CASE WHEN (stock_splits::VARCHAR LIKE '%nan') THEN NULL ELSE stock_splits END AS stock_splits,
           CASE WHEN (capital_gains::VARCHAR LIKE '%nan') THEN NULL ELSE capital_gains END AS capital_gains,
           run_id, fetched_at
    FROM vendor_bars
),
incoming AS (
    SELECT ticker, ts, open, high, low, close, volume, dividends, stock_splits, capital_gains
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, ts
                                     ORDER BY fetched_at DESC, run_id DESC, open DESC NULLS LAST,
                                              high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
                                              volume DESC NULLS LAST) AS rn
        FROM parsed
        WHERE ts IS NOT NULL
    )
    WHERE rn = 1
)
