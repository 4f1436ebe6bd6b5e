WITH {model_input}, {versioned}
SELECT ts, ticker, predicted_close, version, model FROM versioned
