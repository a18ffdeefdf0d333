"""Batch jobs that run the transformations in ``plans`` and write the results."""
