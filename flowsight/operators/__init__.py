"""Reusable DataFrame operators: preparation, encoding, profiling, correlation,
neighbours, balancing, tree and linear models, attribution and evaluation."""
