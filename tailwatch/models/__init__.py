"""Models trained on historical data: imputation, flight phases, anomaly scores, forecasts and corridors."""
