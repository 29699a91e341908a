"""Composed jobs: cleaning with audit and quarantine, the batch ETL, reports and the full run."""
