WITH {model_input}, {labels}
SELECT ticker, ts, open, high, low, close, volume, next_close, target FROM labels
