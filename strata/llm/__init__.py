"""Operators that prepare large text and vector collections for model training."""
