"""Batch jobs that compose operators, models and stores."""
