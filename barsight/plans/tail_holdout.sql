WITH {model_input}, {labels}
SELECT ticker, ts, CASE WHEN r >= n - 200 THEN 'test' ELSE 'train' END AS split FROM pos
