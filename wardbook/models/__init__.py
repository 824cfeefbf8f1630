"""Models for risk scoring, cost prediction, patient segmentation and billing forecasts."""
