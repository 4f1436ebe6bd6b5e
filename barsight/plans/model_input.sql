WITH {model_input}
SELECT ticker, ts, open, high, low, close, volume FROM model_input
