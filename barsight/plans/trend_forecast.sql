WITH {model_input}, {trend_scored}
SELECT ts, ticker, predicted_close, version, model FROM scored
