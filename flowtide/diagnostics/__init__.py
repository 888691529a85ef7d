"""Time series diagnostics for model validation: outliers, baselines, autocorrelation and ARIMA."""
