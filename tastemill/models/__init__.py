"""Embedding models: training, scoring, recommendation and hyperparameter search."""
