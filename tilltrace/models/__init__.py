"""Models trained on the logs: failure prediction, segmentation, recommendations, user behaviour and forecasting."""
