"""Rerunnable pipelines that chain operators and models and persist their results."""
