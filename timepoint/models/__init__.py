"""Delay prediction models, each evaluated on held-out days against a simple baseline."""
