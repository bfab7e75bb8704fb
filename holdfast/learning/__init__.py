"""Distributed training, cross-validation and model search."""
