"""Classifier training, model search and persistence with MLlib."""
