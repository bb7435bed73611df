"""Models trained on readings: load shapes, forecasts, classifiers and network topology."""
