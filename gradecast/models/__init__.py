"""Training, tuning, comparison and inference for grade prediction models."""
