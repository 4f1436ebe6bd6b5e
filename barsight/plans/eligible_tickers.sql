WITH {model_input}
SELECT ticker, n_rows, last_ts FROM eligible
