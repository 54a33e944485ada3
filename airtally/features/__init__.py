"""Feature engineering on CO2 time series, and training sets labelled with camera head counts."""
