"""Reusable DataFrame operators: cleaning, per-claim aggregates, labels, sampling, vocabulary, models."""
