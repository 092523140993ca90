"""Models trained on behavior events: forecasting, propensity scoring, recommendations and anomaly detection."""
