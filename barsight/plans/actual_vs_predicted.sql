WITH {model_input}, {trend_scored}
SELECT ticker, ts, version, model, predicted_close, actual_close, error FROM pairs
