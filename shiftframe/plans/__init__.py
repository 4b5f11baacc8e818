"""Runnable jobs: read the tables from a folder, run an operator, optionally write."""
