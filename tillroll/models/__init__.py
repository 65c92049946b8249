"""Scoring and forecasting models that return predictions alongside actual outcomes for evaluation."""
