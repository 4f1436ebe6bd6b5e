WITH {status}
SELECT run_id, count(*) AS n_symbols,
       count(*) FILTER (WHERE status = 'captured') AS captured,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       CAST(sum(bars) AS BIGINT) AS bars,
       min(first_attempt) AS first_attempt, max(last_attempt) AS last_attempt
FROM status
GROUP BY run_id
