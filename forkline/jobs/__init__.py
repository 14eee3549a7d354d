"""Batch jobs that run an operator and write the resulting tables, models and events.

Each job writes its tables to its own subdirectories of `output`, overwriting earlier results,
logs operational metrics, and returns its main table.
"""
