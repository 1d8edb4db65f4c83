"""Preprocessing, training, tuning and inference for fraud models."""
