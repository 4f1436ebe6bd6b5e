WITH {model_input}, {labels}
SELECT ticker, target, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY ticker) AS share
FROM pos
WHERE r >= 2500
GROUP BY ticker, target
