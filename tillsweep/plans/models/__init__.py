"""Models trained on transactions: fraud scoring, forecasting, segmentation, anomaly detection."""
