"""Gradient-boosted tree classifiers and elastic-net regression, trained on whole tables or on many small groups."""
