"""Reusable DataFrame operators: keyed picks, skew-aware joins, JSON merges,
ordered folds and graph components."""
