all_bars AS (
    SELECT * FROM bars WHERE ticker IN (SELECT ticker FROM eligible)
),
vtrain AS (
    SELECT b.ticker, b.ts, b.close, w.version,
           date_diff('microsecond', w.train_start, b.ts) / 86400e6 AS x
    FROM all_bars b JOIN train_windows w ON b.ts >= w.train_start AND b.ts < w.train_end
),
vmoments AS (
    SELECT ticker, version,
           CASE WHEN var_pop(x) <> 0 THEN covar_pop(x, close) / var_pop(x) ELSE 0 END AS slope,
           avg(close) AS my, avg(x) AS mx, min(x) AS x0, min(ts) AS origin
    FROM vtrain
    GROUP BY ticker, version
),
vfits AS (
    SELECT ticker, version, slope, my - slope * (mx - x0) AS intercept, origin FROM vmoments
),
versioned AS (
    SELECT t.ts, t.ticker,
           f.intercept + f.slope * date_diff('microsecond', f.origin, t.ts) / 86400e6 AS predicted_close,
           w.version, 'Linear Regression' AS model, t.close AS actual_close
    FROM all_bars t
    JOIN train_windows w ON t.ts >= w.test_start AND t.ts < w.test_end
    JOIN vfits f ON f.ticker = t.ticker AND f.version = w.version
)
