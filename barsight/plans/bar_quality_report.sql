WITH grouped AS (
    SELECT symbol, run_id, fetched_at, bar_date, open, high, low, close, volume, dividends,
           stock_splits, capital_gains, count(*) AS copies
    FROM vendor_bars
    GROUP BY ALL
),
flagged AS (
    SELECT *,
           try_cast(nullif(regexp_extract(bar_date, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})([+-]\d{2}:\d{2})$', 1), '') AS TIMESTAMP) IS NULL AS bad_date,
           (open IS NULL OR (open::VARCHAR LIKE '%nan') OR high IS NULL OR (high::VARCHAR LIKE '%nan')
            OR low IS NULL OR (low::VARCHAR LIKE '%nan') OR close IS NULL OR (close::VARCHAR LIKE '%nan')) AS missing
    FROM grouped
),
defects AS (
    SELECT symbol, copies, bad_date,
           NOT bad_date AND missing AS null_price,
           NOT bad_date AND NOT missing
               AND (high < low OR open < low OR open > high OR close < low OR close > high
                    OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS bad_range,
           NOT bad_date AND (volume IS NULL OR volume < 0) AS bad_volume
    FROM flagged
)
SELECT symbol,
       CAST(sum(copies) AS BIGINT) AS "rows",
       CAST(sum(CASE WHEN bad_date THEN copies ELSE 0 END) AS BIGINT) AS bad_date,
       CAST(sum(CASE WHEN null_price THEN copies ELSE 0 END) AS BIGINT) AS null_price,
       CAST(sum(CASE WHEN bad_range THEN copies ELSE 0 END) AS BIGINT) AS bad_range,
       CAST(sum(CASE WHEN bad_volume THEN copies ELSE 0 END) AS BIGINT) AS bad_volume,
       CAST(sum(copies - 1) AS BIGINT) AS repeated
FROM defects
GROUP BY symbol
