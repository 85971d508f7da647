"""Models trained on warehouse data for segmentation, risk scoring, forecasting and anomaly detection."""
