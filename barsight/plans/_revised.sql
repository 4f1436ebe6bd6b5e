old_bars AS (
    SELECT ticker, ts, any_value(open) AS open, any_value(high) AS high, any_value(low) AS low,
           any_value(close) AS close, any_value(volume) AS volume
    FROM price_history
    WHERE close IS NOT NULL
    GROUP BY ticker, ts
),
revised AS (
    SELECT o.ticker, o.ts, o.close AS stored_close, n.close AS incoming_close,
           CASE WHEN n.close <> 0 THEN o.close / n.close END AS close_ratio
    FROM old_bars o JOIN incoming n ON n.ticker = o.ticker AND n.ts = o.ts
    WHERE n.close IS NOT NULL
      AND (o.open IS DISTINCT FROM n.open OR o.high IS DISTINCT FROM n.high OR o.low IS DISTINCT FROM n.low
           OR o.close IS DISTINCT FROM n.close OR o.volume IS DISTINCT FROM n.volume)
)
