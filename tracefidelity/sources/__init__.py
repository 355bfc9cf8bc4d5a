"""Readers for packet traces, uploaded CSV files, job status logs and saved evaluations."""
