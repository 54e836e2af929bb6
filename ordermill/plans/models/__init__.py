"""Models trained on order data. Holdout labels used for evaluation are never seen during training."""
