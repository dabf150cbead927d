"""Classifiers trained on manual labels and historical outcomes."""
