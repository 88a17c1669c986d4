"""Operators for preparing language-model training data, and the jobs that run them over whole tables."""
