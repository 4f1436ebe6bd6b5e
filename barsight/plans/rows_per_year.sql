WITH {model_input}
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS n_rows FROM model_input GROUP BY year(ts)
UNION ALL
SELECT CAST(NULL AS INTEGER) AS year, count(*) AS n_rows FROM model_input
