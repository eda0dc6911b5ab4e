"""Spark jobs that ingest, model and analyse aircraft position reports."""

__version__ = "0.2.1"
