"""Regression models: one small model per monthly series, and a few large models trained on daily data."""
