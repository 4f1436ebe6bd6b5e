kept AS (
    SELECT trim(symbol) AS symbol, security_name, market_category, test_issue, financial_status,
           round_lot_size, etf, next_shares
    FROM symbol_directory
    WHERE trim(symbol) IS NOT NULL AND trim(symbol) <> '' AND NOT starts_with(trim(symbol), 'File Creation Time:')
),
one_line AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol
            ORDER BY (CAST(security_name IS NOT NULL AS INTEGER) + CAST(market_category IS NOT NULL AS INTEGER)
                      + CAST(test_issue IS NOT NULL AS INTEGER) + CAST(financial_status IS NOT NULL AS INTEGER)
                      + CAST(round_lot_size IS NOT NULL AS INTEGER) + CAST(etf IS NOT NULL AS INTEGER)
                      + CAST(next_shares IS NOT NULL AS INTEGER)) DESC,
                     security_name ASC NULLS LAST, market_category ASC NULLS LAST, test_issue ASC NULLS LAST,
                     financial_status ASC NULLS LAST, round_lot_size ASC NULLS LAST, etf ASC NULLS LAST,
                     next_shares ASC NULLS LAST) AS rn
        FROM kept
    )
    WHERE rn = 1
),
listing AS (
    SELECT CAST(row_number() OVER (ORDER BY symbol) AS BIGINT) AS record_id, symbol, security_name,
           market_category, test_issue, financial_status, round_lot_size, etf, next_shares
    FROM one_line
)
