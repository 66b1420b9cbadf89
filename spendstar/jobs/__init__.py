"""Batch jobs that change stored state: loads, repairs, summaries and published results."""
