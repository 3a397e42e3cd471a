"""Fit, tune, save, load and apply binary classifiers, using MLlib for training."""
