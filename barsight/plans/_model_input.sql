bars AS (
    SELECT ticker, ts,
           any_value(open) AS open, any_value(high) AS high, any_value(low) AS low,
           any_value(close) AS close, any_value(volume) AS volume
    FROM price_history
    WHERE close IS NOT NULL
    GROUP BY ticker, ts
),
eligible AS (
    SELECT ticker,
           count(*) FILTER (WHERE ts >= TIMESTAMP '2010-01-01') AS n_rows,
           max(ts) AS last_ts
    FROM bars
    GROUP BY ticker
    HAVING count(*) FILTER (WHERE ts >= TIMESTAMP '2010-01-01') >= 2500
       AND max(ts) >= TIMESTAMP '2024-01-10'
),
model_input AS (
    SELECT * FROM bars
    WHERE ts >= TIMESTAMP '2012-01-01' AND ticker IN (SELECT ticker FROM eligible)
)
