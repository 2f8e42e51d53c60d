"""Topic model training, inference and evaluation."""
