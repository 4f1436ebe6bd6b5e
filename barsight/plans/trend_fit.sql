WITH {model_input}, {trend_scored}
SELECT ticker, n_train, slope, intercept FROM fits
