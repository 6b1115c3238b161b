"""Fitted models: trends, peers, styles, classifiers and portfolio weights."""
