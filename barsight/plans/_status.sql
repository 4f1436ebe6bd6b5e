attempt_summary AS (
    SELECT symbol, run_id, count(*) AS attempts, count(error) AS errors,
           max({'t': attempted_at, 'e': error}) FILTER (WHERE error IS NOT NULL).e AS last_error,
           min(attempted_at) AS first_attempt, max(attempted_at) AS last_attempt
    FROM fetch_attempts
    GROUP BY symbol, run_id
),
bar_counts AS (SELECT symbol, run_id, count(*) AS bars FROM vendor_bars GROUP BY symbol, run_id),
status AS (
    SELECT a.symbol, a.run_id,
           CASE WHEN coalesce(b.bars, 0) > 0 THEN 'captured'
                WHEN a.errors = a.attempts THEN 'failed' ELSE 'empty' END AS status,
           CAST(coalesce(b.bars, 0) AS BIGINT) AS bars, a.attempts, a.errors, a.last_error,
           a.first_attempt, a.last_attempt
    FROM attempt_summary a LEFT JOIN bar_counts b ON b.symbol = a.symbol AND b.run_id = a.run_id
)
